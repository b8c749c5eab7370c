"""Structured Streaming jobs: topic transcoding, keyed file landing, windowed aggregates."""
