"""Preparing text for language-model training: deduplication, decontamination,
language and URL filters, tokenizers, chat formatting, fingerprints and shards.

Each module holds one operator that takes DataFrames and returns DataFrames;
``queries`` applies them to a folder of tables.
"""
