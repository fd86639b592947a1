"""Streaming jobs that incrementally update tables and reports from exports and returns."""
