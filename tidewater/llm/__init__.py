"""Training-data operators: deduplication, filtering, tokenization, formatting and packing of text.

Each module holds one operator as functions from DataFrame to DataFrame; ``jobs`` applies them
to the tables of a data folder. Nothing outside this subpackage imports it.
"""
