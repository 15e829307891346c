"""Operators that turn a text corpus into training data for language models.

They take a DataFrame of documents with an integer ``doc_id`` and a ``text``; some also read ``lang``
or ``source``. Unless documented otherwise, all operators follow these rules:

* Null text is treated as empty, and long text is never truncated.
* Empty input produces an empty result with the usual schema.
* Other columns pass through unchanged, unless an output column of the same name replaces them.
* Row-wise, sharding and mixing operators give duplicate rows and null ids no special treatment.
  Operators that compare documents identify them as described in ``corpus.deduplicate_by_id``.

Nothing outside this package imports it.
"""
