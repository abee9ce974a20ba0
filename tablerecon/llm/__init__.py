"""Operators that prepare text corpora for training language models.

Each module holds one operator over Spark DataFrames and the query that
applies it to the ``documents`` (or ``embeddings``) table of a data folder.
The modules must be importable on the executors, since the numeric and
tokenizer parts run in Python tasks.
"""
