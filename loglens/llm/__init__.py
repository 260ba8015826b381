"""Preparing text corpora for language-model training.

Cleaning, de-duplication, classification, vector search and tokenizing of
documents, web pages and embeddings. Each module holds one operator that takes
and returns DataFrames; ``jobs`` applies them to stored tables.
"""
