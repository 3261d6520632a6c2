"""Structured Streaming jobs over the event log, restartable from their checkpoints."""
