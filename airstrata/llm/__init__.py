"""Operators that prepare text corpora for training language models.

Each module holds one DataFrame operator; `jobs` applies them to stored tables.
"""
