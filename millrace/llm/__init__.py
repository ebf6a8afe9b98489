"""Text preprocessing for language-model training: extraction, filtering, deduplication, tokenisation and search.

Nothing else in millrace imports this package. Unlike the rest, it runs Python in tasks, so executors need millrace
and its ``llm`` extra installed.

Operators that add columns preserve all input rows, including duplicates, and all other columns. An added column
overwrites an input column of the same name. Texts are processed in full regardless of length, and empty input
produces empty output.
"""
