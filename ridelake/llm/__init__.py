"""Preparation of text corpora and embeddings for language-model training.

Each module holds one operator: DataFrames in, a DataFrame out, plus a
``run_<name>(spark, source_dir)`` job over the tables of a source folder.
"""
