"""Operators that prepare a text corpus for training a language model.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Null text is treated as empty.
Other columns, regardless of name, are ignored by reports and passed through by filters. Empty input produces an
empty result with the usual schema. Each operator documents how it handles null and duplicate ids.
"""
