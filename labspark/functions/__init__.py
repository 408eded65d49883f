"""Column expressions: code and key cleaning, article JSON fields, tokens, colours."""
