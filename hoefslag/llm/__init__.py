"""Operators that prepare text corpora for language-model training.

Every operator takes a DataFrame of documents (an id and a text column, other
columns are ignored or passed through) and does its work as Spark jobs. Nothing
outside this subpackage imports it.
"""
