"""Column expressions: CIGAR, flag, quality and row helpers (all JVM-side)."""
