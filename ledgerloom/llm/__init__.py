"""Corpus preparation for language-model training: language, duplicates, quality, mixing, tokens, shards."""
