"""Operators that prepare text corpora for training language models.

Each module holds one operator over plain DataFrames; ``queries`` applies them
to the ``documents``, ``benchmark`` and ``labels`` tables of a folder.
"""
