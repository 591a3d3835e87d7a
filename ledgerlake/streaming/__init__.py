"""Structured Streaming jobs that keep tables current as source files arrive."""
