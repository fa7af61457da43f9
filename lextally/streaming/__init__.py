"""Continuous word counts with Structured Streaming."""
