"""Preparing text and vectors for language-model training.

Every module holds one operator that takes DataFrames, and a ``*_job(spark,
folder)`` function that applies it to the ``documents`` or ``embeddings``
table of a data folder. A *word* is a maximal run of bytes other than space
and the control characters tab to carriage return.
"""
