"""Preparation of language-model training data: cleaning, deduplication, scoring, formatting and packing.

Each module holds one operator that takes and returns DataFrames. ``queries`` applies the operators
to whole tables, and the top-level module ``corpus_pipeline`` chains five of them.
"""
