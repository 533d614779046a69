"""Operators for preparing language-model training data: deduplication, filters, mixing, packing.

Every operator takes and returns DataFrames. ``queries`` applies each of them to whole tables.
"""
