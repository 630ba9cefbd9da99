"""Preparing text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and a job over a folder of
source tables. The other subpackages do not depend on this one.
"""
