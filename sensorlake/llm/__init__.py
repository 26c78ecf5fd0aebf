"""Operators that turn text, pages and vectors into training data for language models.

Each module holds one operator with a general interface; ``queries`` applies them to the
``documents``, ``pages`` and ``embeddings`` tables of a data folder.
"""
