"""Operators that prepare a text corpus for language model training.

Documents are rows with at least ``doc_id`` and ``text``. The rest of the package does not depend on this subpackage.
"""
