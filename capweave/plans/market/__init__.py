"""Total-market and market segment indices."""
