"""Table sources: open named tables as DataFrames."""
