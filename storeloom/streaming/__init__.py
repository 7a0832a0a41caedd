"""Structured Streaming versions of the loads and of the running sales counters."""
