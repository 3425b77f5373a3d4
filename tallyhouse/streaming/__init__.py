"""Structured Streaming jobs. Each job stores its checkpoints, state and output under one directory."""
