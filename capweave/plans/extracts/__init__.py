"""Selecting, storing and exporting the source tables."""
