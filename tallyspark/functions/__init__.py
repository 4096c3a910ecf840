"""Column expressions: payload decoding, strict JSON event parsing, time handling, ids."""
