"""Materializations that apply operators to tables: loads, snapshots, seeds, summaries, checks."""
