"""Structured Streaming jobs: file sources with checkpoints, event-time rollups and keyed state."""
