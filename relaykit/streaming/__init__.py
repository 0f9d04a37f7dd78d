"""Structured Streaming jobs: event delivery, message counts and the stateful transaction stream."""
