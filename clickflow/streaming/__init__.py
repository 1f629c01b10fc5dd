"""Structured Streaming jobs: micro-batch handlers, state and recovery."""
