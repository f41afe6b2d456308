"""Model fitting and scoring."""
