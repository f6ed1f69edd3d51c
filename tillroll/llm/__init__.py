"""LLM training data preparation: cleaning, deduplication, search, mixing, packing and sharding.

Nothing else in the library imports this subpackage.
"""
