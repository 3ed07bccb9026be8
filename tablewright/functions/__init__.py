"""Column functions for use in Python and SQL models."""
