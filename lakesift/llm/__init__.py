"""Preparation of text corpora for training language models.

One module per operation (quality scores, duplicates, shards, language, ...); each works on a
DataFrame of documents and leaves the reading and writing to its caller. ``jobs`` applies the
operations to the tables of a folder.
"""
