"""Operators that prepare text for language-model training: deduplication,
decontamination, quality and language models, secret scans, tokenising and chat
formatting. Nothing else in the library imports this package."""
