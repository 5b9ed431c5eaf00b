"""Structured Streaming jobs that process upload files and catalog edits as they arrive."""
