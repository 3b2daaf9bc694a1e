"""Preparing text corpora for training language models.

Operators over a table of documents ``(doc_id, text, ...)``: fingerprints, near-duplicate and
line removal, quality and toxicity scores, credential scans, token counts, segmentation and
packing, and exact search over embedding vectors. ``jobs`` applies each to stored tables.
"""
