"""Structured Streaming jobs fed by monthly landing files."""
