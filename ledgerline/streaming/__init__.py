"""Structured Streaming jobs: bronze feeds merged into curated tables, and the warehouse cycle."""
