"""Column expressions for text, times of day and calendar dates."""
