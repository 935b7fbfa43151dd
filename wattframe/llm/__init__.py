"""Operators that turn a text corpus into training data: clean, deduplicate, mix, tokenise, search."""
