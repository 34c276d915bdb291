"""Structured Streaming jobs: questions and chat turns answered as they arrive."""
