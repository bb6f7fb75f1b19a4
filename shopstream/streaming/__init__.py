"""Structured Streaming jobs over the session, pageview and order feeds."""
