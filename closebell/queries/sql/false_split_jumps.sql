SELECT * FROM split_jumps
