"""Compositions of operators: the lazily built lakehouse, the refresh job and named queries."""
