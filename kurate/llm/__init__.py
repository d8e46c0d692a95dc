"""Preparation of text corpora for training language models.

Each module holds one operator (DataFrames in, a DataFrame out);
:mod:`kurate.llm.queries` applies them to a folder of Parquet tables.
"""
