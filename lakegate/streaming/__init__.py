"""Structured Streaming jobs that update the layers incrementally and resume from checkpoints."""
