"""Structured Streaming jobs: decode pages, keep staged prices, checkpoints and the fact table current."""
