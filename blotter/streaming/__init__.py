"""Structured Streaming jobs: arriving files and report versions, kept up to date."""
