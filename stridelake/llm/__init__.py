"""Preparing text corpora for training language models.

Every module holds one operator; ``queries`` applies each of them to the tables of
a folder.  Nothing else in the library depends on this package.
"""
