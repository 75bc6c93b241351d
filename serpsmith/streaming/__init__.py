"""Structured Streaming jobs that update tables incrementally as events, exports and fetches arrive."""
