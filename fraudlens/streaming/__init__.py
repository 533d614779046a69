"""Structured Streaming jobs over the raw transaction topic."""
