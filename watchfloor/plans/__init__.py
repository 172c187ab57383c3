"""Batch jobs that compose the operators and publish their results."""
