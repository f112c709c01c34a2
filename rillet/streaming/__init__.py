"""Structured Streaming forms: keyed state functions and restartable query runners."""
