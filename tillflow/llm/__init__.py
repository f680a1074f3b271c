"""Preparing text corpora for language-model training.

Deduplication, filtering, mixing, formatting and packing of document tables.
Every operator takes DataFrames and returns DataFrames; ``jobs`` applies them to
the tables of a folder.
"""
