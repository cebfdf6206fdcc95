"""Preparation of training text for language models: mixing, extraction, deduplication, filtering, scoring."""
