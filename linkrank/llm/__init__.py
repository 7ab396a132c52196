"""Preparing text for language-model training: identification, deduplication, extraction, tokens."""
