"""Incremental updates of stored tables from vendor deliveries."""
