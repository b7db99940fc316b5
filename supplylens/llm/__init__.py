"""Operators that prepare text corpora for training language models.

Each module holds one operator over DataFrames; :mod:`supplylens.llm.queries`
applies them to the ``documents`` and ``conversations`` tables.
"""
