"""Column expressions: exact integer arithmetic, line parsing, UTC date handling and deterministic random values."""
