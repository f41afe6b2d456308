"""Index levels and divisors."""
