"""Preparation of text corpora for language-model training.

Sharding, quality rules, passage and near-duplicate removal, language
identification, secret scans, vector search, chat rendering, packing and
mixing.  ``fennec.llm.queries`` applies each to the tables of a folder.
"""
