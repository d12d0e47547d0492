"""Preparation of text corpora for language-model training, as distributed Spark jobs.

Each module holds one operator over a table of documents (or of embeddings), with its own
general interface; ``queries`` applies them to the tables of a data folder.
"""
