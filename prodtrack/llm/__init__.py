"""Preparation of text corpora for training language models.

Each module holds one operator on a DataFrame of documents; ``queries`` applies
them to the tables of a data folder.  Nothing outside this package uses it.
"""
