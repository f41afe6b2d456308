"""Attributes of securities, issuers and companies."""
