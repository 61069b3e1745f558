"""Structured Streaming jobs that consume the feed of new, amended and voided sales."""
