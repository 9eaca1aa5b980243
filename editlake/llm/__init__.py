"""Training data preparation for language models: filtering, deduplication, mixing and formatting.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise, an operator returns
every input row, including duplicates, with its output columns added. These overwrite columns of the same name; all
other columns pass through regardless of name. Null text is treated as an empty string, null ids sort last, and
empty input produces empty output. Text is always processed in full, without truncation.
"""
