"""Operators for preparing language-model training text: filtering, deduplication,
decontamination, mixing and sharding of document tables."""
