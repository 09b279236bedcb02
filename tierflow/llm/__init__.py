"""Preparation of language-model training data: deduplication, quality and URL
filters, text extraction, tokenizing, scoring, search and source mixing."""
