"""Column expressions: JSON decoding, day windows, request addresses."""
