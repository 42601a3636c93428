"""Structured Streaming scoring of incoming requests."""
