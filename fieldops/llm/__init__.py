"""Preparation of text corpora for model training: cleaning, deduplication, mixing, packing.

Each module holds one operator that takes and returns DataFrames; ``jobs`` applies them to the
tables of a folder. Intermediate tables go below the shared folder of ``spark.checkpoint.dir``.
"""
