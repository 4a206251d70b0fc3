"""Structured Streaming versions of the loads. Results are independent of batching, arrival order and restarts."""
