"""Operators for preparing text corpora for language models: exact and near duplicates,
benchmark leaks, toxicity, scoring, tokenising, sharding and archives.

Every operator takes a DataFrame with an id and a text column, reads whole texts and
returns a DataFrame.  Null texts count as empty.
"""
