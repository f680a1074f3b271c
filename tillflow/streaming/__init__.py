"""Structured Streaming loads over the landing stream."""
