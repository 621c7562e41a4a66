"""Preparing text corpora for language-model training.

Each module holds one operator over a DataFrame of documents (or pages) and the
thin query function of ``(spark, base_dir)`` that applies it to a stored table.
Nothing else in the library imports this subpackage.
"""
