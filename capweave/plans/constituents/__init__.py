"""Index members and portfolio holdings."""
