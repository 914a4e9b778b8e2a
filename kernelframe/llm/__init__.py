"""Operators that prepare text corpora for language-model training.

They take documents with ``doc_id BIGINT, text STRING`` and any extra columns, and share these rules:

* Null text is treated as empty, and invalid UTF-8 bytes are decoded as U+FFFD.
* Texts are processed in full, without truncation.
* Ids should be unique, but null and duplicate ids are accepted: every input row gets its own result.
* Empty input produces an empty result with the usual schema.
* When input columns are passed through, an output column overwrites an input column of the same name.
  No other column names are reserved.
"""
