"""Read-only reports on turbine data. Each takes DataFrames and returns a DataFrame."""
