"""Structured Streaming jobs over the order items."""
