"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Each operator has its own module and works on DataFrames. `queries` applies the operators to the
tables in a folder.
"""
