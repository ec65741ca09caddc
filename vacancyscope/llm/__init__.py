"""Preparing text corpora for language-model training.

One module per operator; each takes and returns DataFrames and states what it
does with nulls, empty texts, ties and repeated rows. ``jobs`` applies the
operators to the tables of a folder.
"""
