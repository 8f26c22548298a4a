"""Corpus preparation for language-model training: filtering, deduplication, sharding and packing.

Every operator takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless its
docstring says otherwise, it returns each input row once, with all input columns plus its result
columns. A result overwrites an input column of the same name; no other column name is reserved.

Where order matters, documents are ordered by ascending ``doc_id``, nulls last. Rows with the same
ID and text are duplicates of one document and get the same result. Rows with the same ID but
different texts are distinct documents, ordered by a hash of the text.
"""
