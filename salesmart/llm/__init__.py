"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication and packing."""
