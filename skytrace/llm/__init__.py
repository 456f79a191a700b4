"""Operators for preparing text corpora: tokenizing, deduplication, filtering, mixing."""
