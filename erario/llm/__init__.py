"""Text corpus preparation for language-model training: filtering, deduplication, scoring and packing.

Spark handles partitioning and shuffling, while NumPy processes bounded-size batches within each task.
Documents are rows with ``doc_id`` and ``text`` columns. Unless an operator documents otherwise:

- null text is treated as empty, and texts of any length are processed without truncation;
- duplicate rows are preserved, and empty input produces empty output;
- other columns pass through, but a column with the same name as an output column is overwritten.
"""
