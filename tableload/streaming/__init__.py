"""Structured Streaming loaders that apply feeds batch by batch."""
