"""Preparation of text corpora for language-model training.

Operators over tables of documents, web pages and labels: licence recognition, quality and
toxicity scores, exact and near de-duplication of documents and lines, removal of benchmark
passages, token counts, sequence packing and web archives.  ``jobs`` applies each of them to a
folder of Parquet tables.

Every operator selects the columns it needs by name, so further columns of the input, whatever
their names, neither reach nor disturb the result.  Null text counts as empty text.
"""
