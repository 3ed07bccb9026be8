"""Jobs that test, reconcile and catalog the raw tables."""
