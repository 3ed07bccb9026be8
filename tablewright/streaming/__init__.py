"""Run table loads as Structured Streaming jobs."""
