"""Column expressions and metadata helpers shared by the jobs."""
