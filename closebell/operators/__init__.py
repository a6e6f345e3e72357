"""DataFrame transformations, from bar cleaning to reporting."""
