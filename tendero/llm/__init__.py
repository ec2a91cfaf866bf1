"""Preparation of text corpora for training language models.

Each module holds one operator on DataFrames of documents, vectors or pages.
Nothing outside this subpackage depends on it.
"""
