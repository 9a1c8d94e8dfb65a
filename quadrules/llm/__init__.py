"""Preparation of text corpora for language-model training, as Spark jobs.

Every operator takes a DataFrame with an id column and a text column and returns a
DataFrame. Nothing outside this package imports it.
"""
