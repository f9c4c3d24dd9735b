"""Operators that turn a text corpus into training data for language models.

They share a few conventions:

* Documents have the columns ``doc_id`` and ``text``. Every row is a document, even if its id is null or duplicated,
  and null text is treated as empty.
* Other columns are passed through. An output column replaces an input column of the same name.
* Token ids are encoded as ``binary``: packed little-endian unsigned 32-bit integers.
* Each document is processed whole, so task memory scales with the longest document.
"""
