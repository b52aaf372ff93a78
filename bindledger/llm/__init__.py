"""Operators that turn a raw corpus into training data for language models.

This package is separate from billing: it reuses the generic Spark helpers, and nothing else in the
library imports it.
"""
