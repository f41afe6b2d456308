"""Rates and volumes of secured loans."""
