"""Operators that turn a table of documents into language-model training data.

Each module holds one operator with its own general interface and a function ``(spark, folder)`` that applies it to
the whole tables in ``folder``.
"""
