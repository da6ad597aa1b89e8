"""Preparing text for language-model training: filters, deduplication, mixing and token files.

Every module holds one operation on DataFrames of documents or pages; ``queries`` applies each
with production parameters to the tables of a folder.
"""
