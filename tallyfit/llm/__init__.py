"""LLM training data preparation: filtering, deduplication, scoring, mixing and tokenization.

Text operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``. These are selected
first, so extra columns cannot cause name collisions. Nothing else in the library depends on this package.
"""
