"""Corpus preparation for language model training: extract, filter, deduplicate, tokenize, pack.

A corpus is a table with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- null text is treated as empty, and long text is never truncated;
- a *word* is a sequence of characters other than ASCII whitespace;
- each input row, including duplicates, produces one output row, and empty input produces none;
- other columns pass through, but an output column overwrites an input column of the same name.
"""

from feedmill.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
