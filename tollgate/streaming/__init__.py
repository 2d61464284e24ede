"""Structured Streaming jobs. Progress lives only in each query's checkpoint folder."""
