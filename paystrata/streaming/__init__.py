"""Streaming jobs that incrementally update tables from raw rows."""
