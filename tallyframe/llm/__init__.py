"""Preparing text for language-model training: filtering, deduplication, decontamination, mixing."""
