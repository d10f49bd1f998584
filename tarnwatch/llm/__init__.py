"""Preparation of text corpora: filtering, de-duplication, redaction, tokens, packing.

Every module holds one operator.  An operator takes DataFrames and its own
parameters; the thin function at the end of a module applies it to the tables
of one folder.
"""
