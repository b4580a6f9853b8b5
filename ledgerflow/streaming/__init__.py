"""Structured Streaming jobs over landed files, checkpointed for exactly-once restarts."""
