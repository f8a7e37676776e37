"""Structured Streaming versions of the bronze, silver, daily-metric and quality jobs."""
