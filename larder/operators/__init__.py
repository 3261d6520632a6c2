"""Table-level operators: DataFrames in, DataFrames out, no actions inside."""
