"""Column expressions: scoring, request parsing, validation and client payloads."""
