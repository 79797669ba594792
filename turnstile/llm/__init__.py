"""Operators for preparing language-model training text, each a function of DataFrames."""
