"""Operators: DataFrame-to-DataFrame jobs over reads, genome and sites."""
