"""Structured Streaming jobs that update tables incrementally as rows, messages and files arrive."""
