"""Operators that prepare text and vectors for training language models.

Each module holds one operator over whole tables; ``jobs`` applies them to a
folder of tables. Nothing outside this subpackage imports it.
"""
