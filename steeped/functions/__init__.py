"""Column expressions: whitespace stripping, price parsing, calendar fields and keyed random draws."""
