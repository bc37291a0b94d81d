"""Structured Streaming jobs that incrementally update tables as sales line files arrive."""
