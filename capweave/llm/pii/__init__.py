"""Pseudonymize PII by replacing it with keyed surrogates of the same type."""
