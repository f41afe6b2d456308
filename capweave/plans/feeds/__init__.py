"""Replay full source tables through the streaming jobs."""
