"""Text corpus and embedding preparation for LLM training. See README.md in this package."""
