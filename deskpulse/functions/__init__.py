"""Column expressions: periods, labels, names, scores, text and HTML."""
