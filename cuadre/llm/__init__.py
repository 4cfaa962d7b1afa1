"""Operators that turn a web crawl into LLM training data. The rest of the library does not depend on them.

Documents are rows with ``doc_id`` and ``text`` columns. All operators process the full text and handle
edge cases consistently:

- Null text is treated as an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
- ``doc_id`` may be null or duplicated. Reports have one row per input row. Where order matters, rows are
  sorted by id ascending with nulls last, and ties are broken by a hash of the text.
- Other columns may have any name. Reports omit them, and filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
