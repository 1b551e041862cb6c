"""Preparation of text corpora for language-model training: quality, deduplication, tokens, packing, archives.

Every module has one operator, a function from DataFrame to DataFrame that works on any
table with an id and a text column, and a query ``f(spark, folder)`` that runs it over the
whole ``documents`` (or ``pages``) table.
"""
