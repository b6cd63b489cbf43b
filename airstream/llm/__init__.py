"""Preparing text corpora for language-model training: extraction, filtering, de-duplication, packing.

Each module holds one operator that takes and returns DataFrames, and a
``..._of_tables`` style entry that applies it to the tables of a folder.
Nothing else in ``airstream`` imports this package.
"""
