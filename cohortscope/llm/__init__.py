"""Operators that prepare text corpora and embeddings for training language models.

Each module holds one operator. It takes a DataFrame and returns a DataFrame;
``jobs`` applies the operators to the tables of a data folder.
"""
