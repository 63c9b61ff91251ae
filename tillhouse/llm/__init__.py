"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text`` and always process the full text. Unless
documented otherwise, null text is treated as empty, each input row produces one output row even if
its id is null or duplicated, and empty input produces an empty result. An operator that adds
columns overwrites input columns of the same name; all other input columns are ignored.
"""
