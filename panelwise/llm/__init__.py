"""Preparation of training text: cleaning, deduplication, mixing and sharding of document tables."""
