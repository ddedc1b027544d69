"""Preparing text corpora for language-model training.

Each module holds one operator over plain DataFrames and, below it, the job
that applies the operator to a folder of tables.
"""
