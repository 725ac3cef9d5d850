"""Preparing text for language-model training: filters, joins, search, tokens and scores.

Each module holds one operator that takes and returns DataFrames;
``queries`` applies them to the tables of a data folder.
"""
