"""Preparing text corpora for language-model training: de-duplication, extraction,
language identification, tokenisation and packing, as operators on DataFrames."""
