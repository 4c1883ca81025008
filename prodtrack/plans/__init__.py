"""Reports built from the clean inputs: daily board, progress, backlog,
declarations and data-quality checks."""
