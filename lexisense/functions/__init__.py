"""Column expressions: the standard tokenizer and small scalar helpers."""
