"""Structured Streaming jobs that process collector deliveries."""
