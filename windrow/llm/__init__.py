"""Operators that turn a crawled corpus into training data for language models.

Unless its docstring says otherwise, an operator preserves all input rows, including duplicates,
and appends its output columns. An input column with the same name as an output column is replaced.
Null text is treated as empty, and an empty input produces an empty result.
"""
