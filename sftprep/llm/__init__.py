"""Preparing text corpora for language-model training.

Each module holds one operator on documents or embeddings: personal data,
source mixing, near-duplicate vectors, subword encoding, repeated lines, exact
copies, token counts, language, near-duplicate texts and toxicity.  ``jobs``
applies each of them to the stored tables.
"""
