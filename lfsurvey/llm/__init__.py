"""Operators that prepare text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies
each of them to whole tables in a folder.
"""
