"""Table-level billing operators: each takes and returns DataFrames."""
