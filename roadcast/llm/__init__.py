"""Operators that prepare text corpora for language-model training.

Each operator takes DataFrames and returns DataFrames.  ``roadcast.llm.queries``
applies them to stored tables.  Nothing else in the library imports this package.
"""
