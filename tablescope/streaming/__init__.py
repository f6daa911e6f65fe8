"""Structured Streaming jobs: the stateless text rules applied to rows as they arrive."""
