"""Structured Streaming jobs that keep staging and the published tables up to date."""
