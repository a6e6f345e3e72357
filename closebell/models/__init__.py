"""Models fitted on the price panel: forecasts, clusters and outlier scores."""
