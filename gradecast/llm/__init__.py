"""Operators that turn a raw text corpus into training data: quality rules,
duplicate removal, tokenisation, packing, URL and toxicity scores, chat formatting."""
