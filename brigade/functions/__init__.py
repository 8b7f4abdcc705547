"""Column expressions: exact numbers, text, dates, id lists and cleaning rules."""
