"""DataFrame operators. Each function takes DataFrames and returns a DataFrame."""
