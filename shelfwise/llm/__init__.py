"""Operators for preparing text corpora and embeddings as model training data.

Each module holds one operator on DataFrames; :mod:`shelfwise.llm.queries`
applies them to a folder of tables.
"""
