"""Structured Streaming jobs over landing incident rows."""
