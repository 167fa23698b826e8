"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. ``queries`` applies each
operator to the tables of a folder; the other modules hold the operators.
"""
