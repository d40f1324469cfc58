"""Operators that turn raw text into training data for language models.

No other library module imports this subpackage, and it is the only one requiring the ``llm`` extra.
"""
