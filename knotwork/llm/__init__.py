"""Text preparation for language model training: filtering, deduplication, mixing, packing, search and archives.

Operators take and return DataFrames. Those that evaluate rows return every input row, including duplicates, with
result columns appended. An input column with the same name as a result column is replaced; all others pass through.
Several operators read their input more than once, so it must be deterministic, such as a materialized table.
"""
