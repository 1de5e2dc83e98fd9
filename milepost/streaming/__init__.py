"""Structured Streaming jobs that keep stored tables up to date as runs and files arrive."""
