"""Column expressions: payload decoding and encoding, number formatting, line parsing."""
