"""Column expressions: typed parsing, context decoding and text normalization."""
