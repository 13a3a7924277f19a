"""Operators that prepare a text corpus for training language models. See README.md in this directory for an overview.

Document tables have the columns ``doc_id`` (an integer) and ``text``. Nothing else in the library imports
this package.
"""
