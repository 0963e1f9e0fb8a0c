"""Structured Streaming jobs that keep features, profiles and alerts up to date."""
