"""Reconstructions of the headline index and its index family."""
