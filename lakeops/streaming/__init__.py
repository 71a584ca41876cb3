"""Structured Streaming jobs with checkpoints, watermarks and replay-safe sinks."""
