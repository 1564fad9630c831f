"""Reports and table changes, each a function from DataFrames to a DataFrame."""
