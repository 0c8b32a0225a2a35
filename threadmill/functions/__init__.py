"""Column expressions for text, JSON fields, timestamps, headers, scores and vectors."""
