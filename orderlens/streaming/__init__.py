"""Structured Streaming versions of the order fact and the figures built on it."""
