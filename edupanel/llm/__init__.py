"""Operators for preparing language-model training data: filtering, near-duplicate detection, packing, sharding."""
