"""Operators for preparing language-model training data: filtering, deduplication,
decontamination, extraction, counting and mixing of text corpora."""
