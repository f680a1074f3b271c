"""Composite jobs that chain operators and publish their tables."""
