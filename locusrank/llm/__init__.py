"""Operators that turn a corpus of documents into training data for language models.

Documents are rows with a ``doc_id`` and a ``text``. The rest of the library does not depend on this package.
"""
