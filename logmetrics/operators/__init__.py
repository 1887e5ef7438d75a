"""Transformations from DataFrame to DataFrame; they run on batch and streaming input."""
