"""Preparation of text for language-model training: cleaning, de-duplication,
mixing, tokenising and packing of document tables."""
