"""Operators for preparing text corpora at scale: language, toxicity, personal data,
quality, near duplicates, repeated passages, decontamination, token counts, packing and
web archives."""
