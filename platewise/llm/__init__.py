"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator: language identification, near-duplicate texts and
vectors, personal data, source mixing, sequence packing, web archives, document
fingerprints, token files and URL rules. ``queries`` applies them to whole tables.
"""
