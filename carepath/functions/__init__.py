"""Column expressions: codes, sentinels and text rendering."""
