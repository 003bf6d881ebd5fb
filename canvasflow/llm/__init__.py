"""Operators that prepare a text corpus for language-model training.

Every module holds one operator with its own general interface, plus a thin
``run_*`` function of (spark, folder) that applies it to a whole table.  No
other package of the library imports this one.
"""
