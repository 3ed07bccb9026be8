"""Jobs that create tables and load them incrementally."""
