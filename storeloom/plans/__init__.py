"""The store's jobs, each a function from DataFrames (or a folder) to DataFrames."""
