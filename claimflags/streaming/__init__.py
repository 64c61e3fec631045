"""Structured Streaming jobs over the claim update feed."""
