"""Structured Streaming versions of the check-in, daily count, duty and registration jobs."""
