"""Structured Streaming jobs over the message log and the activity events."""
