"""Text preparation for LLM training: filtering, deduplication, redaction, mixing, formatting and packing.

Documents are DataFrames with an integer ``doc_id`` and a ``text`` column. Throughout this package, null text is
treated as empty, words are delimited by ASCII whitespace, and offsets are zero-based, end-exclusive code point indices.
"""
