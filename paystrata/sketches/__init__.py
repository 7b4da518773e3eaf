"""Approximate statistics from mergeable sketches, and similarity search."""
