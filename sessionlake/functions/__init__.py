"""Column expressions: change-envelope codec, amount and instant parsing, draws."""
