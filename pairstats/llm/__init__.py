"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with ``doc_id`` and ``text``, and follow these conventions:

* Other columns pass through, unless a result column of the same name overwrites them.
* Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
* Texts are processed whole, so a task needs memory in proportion to its longest text.
* Empty input produces an empty result with the usual schema.
"""
