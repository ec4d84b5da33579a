"""Column expressions: strict JSON over variants, time conversions, decimal conformance."""
