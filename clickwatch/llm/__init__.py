"""Operators that prepare text for training language models.

Each module holds one operator with its defined cases; ``jobs`` applies them to
the tables of a folder.
"""
