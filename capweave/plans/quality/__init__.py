"""Validation, profiling and comparison of the source tables."""
