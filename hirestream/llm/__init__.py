"""Operators that prepare text corpora and embeddings for training language models.

Every operator takes and returns DataFrames and reads only the columns it names, so
tables may carry any others.  ``queries`` applies each one to the tables of a folder.
"""
