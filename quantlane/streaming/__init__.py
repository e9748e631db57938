"""Structured Streaming jobs: day-by-day feeds, daily sentiment, the append-only asset
dictionary and daily scoring."""
