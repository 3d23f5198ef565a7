"""Operators that prepare text corpora for language-model training.

Filtering, near-duplicate removal, tokenization, packing, sharding and archive formats,
each a Spark job over whole tables. ``carestar.llm.queries`` applies them to a folder of
corpus tables.
"""
