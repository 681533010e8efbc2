"""Streaming jobs. Each takes a stream and a `StreamJob`, and returns the running query."""
