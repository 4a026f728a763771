"""Preparation of training text: deduplication, filtering, tokenising and packing on Spark."""
