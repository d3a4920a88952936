"""Text-corpus operators for preparing language-model training data.

Each module holds one operator over DataFrames; ``jobs`` applies them to the
tables of an input folder. Nothing outside this subpackage imports it.
"""
