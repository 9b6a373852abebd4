"""Ingest jobs: turn landed rows (as delivered, dirty) into clean keyed tables."""
