"""Operators that prepare a text corpus for training a language model.

The rest of the library does not depend on this package. ``queries`` applies each operator to a data folder.
"""
