"""Operators that prepare language-model training data: sharding, archives, filtering,
deduplication, mixing, tokenising and vector search over tables of any size."""
