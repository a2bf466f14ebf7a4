"""Column expressions and id numbering shared by the jobs."""
