"""End-to-end projects whose models are built in dependency order and then tested."""
