"""Structured Streaming jobs: schedule workbooks as they arrive and production
declarations applied continuously, with restart-safe checkpoints."""
