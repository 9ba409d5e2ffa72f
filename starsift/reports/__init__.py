"""Review reports, each implemented as a function that takes DataFrames and returns a DataFrame."""
