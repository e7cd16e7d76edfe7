"""Structured Streaming jobs that update tables incrementally, applying each batch exactly once."""
