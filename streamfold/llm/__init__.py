"""Preparation of language-model training text: deduplication, extraction, formatting, scoring and mixing.

Every operator takes and returns DataFrames. Those that need several passes
write small work tables under the session's checkpoint folder, so a lost
executor costs a re-read and not a recomputation.
"""
