"""Preparation of text corpora for language-model training: one module per operation.

``corpus_jobs`` holds the ready-made jobs over a folder of tables.
"""
