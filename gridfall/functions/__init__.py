"""Column expressions for move validation, JSON documents, boards, timestamps and text."""
