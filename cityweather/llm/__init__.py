"""Operators that prepare text and embedding corpora for training language models.

Each module holds one operator with a general DataFrame interface. ``queries``
applies them to the corpus tables ``documents``, ``pages`` and ``embeddings``.
Nothing else in the library imports this subpackage.
"""
