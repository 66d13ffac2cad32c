"""Structured Streaming job runners and operators that keep state between micro-batches."""
