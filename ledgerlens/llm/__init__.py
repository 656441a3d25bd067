"""Operators that prepare text corpora for language-model training.

One module per operator. Each works on any table with the columns it names and
keeps or ignores further columns; nothing else in the library imports them.
"""
