"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames; ``jobs`` applies
them to the tables of a corpus folder.  The modules that look inside texts read them as
Arrow batches and work on their UTF-8 bytes with numpy, so nothing runs per row in Python
but small set operations.
"""
