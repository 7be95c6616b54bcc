"""Operators that prepare text, page and vector collections for language-model
training: sharding, nearest neighbours, near-duplicates, quality, HTML
extraction, packing, toxicity, mixing and personal data.

Each module holds one operator over DataFrames; ``jobs`` applies them to a
folder of tables.
"""
