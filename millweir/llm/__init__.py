"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``, and handle edge cases consistently:

* Null text is treated as empty, and an empty table produces an empty result.
* Texts are never truncated, regardless of length.
* Other columns are ignored, whatever their names. Functions that filter documents pass them through unchanged.
* Operators that evaluate each text independently return one result per row, even for null and duplicate ids.
* Operators that compare documents identify them by id; see :func:`millweir.llm.documents.deduplicate_by_id`.
* A *word* is a maximal run of characters other than ASCII whitespace (U+0009 to U+000D and U+0020).

Nothing else in the library depends on this package.
"""
