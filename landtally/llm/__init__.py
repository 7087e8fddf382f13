"""Operators that turn a table of documents into training data for language models.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and handles edge
cases the same way:

* Null text is treated as an empty string. Text is never truncated, regardless of length.
* ``doc_id`` may be null or duplicated. Each input row gets its own result.
* Extra columns never affect the result. If an operator passes input columns through, a result
  column overwrites any input column of the same name.
* Empty input produces an empty result with the usual schema.

Intermediate tables are written under ``spark.checkpoint.dir``, so jobs survive executor loss.
"""
