"""Preparing text for language-model training: filtering, de-duplication, extraction and packing.

Every operator takes DataFrames and returns a DataFrame.  Nothing else in the library
imports this package.
"""
