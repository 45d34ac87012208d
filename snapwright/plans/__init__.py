"""Table builders, reports, rebuilds and state merges over DataFrames."""
