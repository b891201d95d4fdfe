"""Text preprocessing for LLM training: filter, deduplicate, decontaminate, mix, tokenise and shard.

Operators take DataFrames and select only the columns they need, so extra input columns cannot cause name
collisions. ``jobs`` applies each operator to the tables in a data directory. Nothing else in the library
imports this package.
"""
