"""Repair conversations at minimum edit cost so that user and assistant turns alternate."""
