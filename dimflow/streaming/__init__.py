"""Structured Streaming jobs over the staging feed and the export documents."""
