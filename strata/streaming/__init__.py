"""Structured Streaming jobs over landing order lines and customer deliveries."""
