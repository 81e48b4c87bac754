"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator; ``queries`` applies them to the ``documents``
and ``benchmark`` tables.  Nothing outside this package imports it.
"""
