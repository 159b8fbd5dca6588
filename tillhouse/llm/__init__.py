"""Text preprocessing for LLM training: filtering, deduplication, tokenization and packing.

A *documents* table has a long `doc_id` column, a string `text` column and any number of other
columns. Null text is always treated as an empty string. Columns added by an operator overwrite
input columns of the same name. Nothing else in tillhouse depends on this package.
"""
