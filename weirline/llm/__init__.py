"""Prepare text corpora for training language models: extract, filter, deduplicate and tokenize.

Operators take DataFrames and read only the columns they need, so extra columns never cause name
collisions. Documents have an integer ``doc_id`` column and a ``text`` column. Nothing else in the
library imports this package.
"""
