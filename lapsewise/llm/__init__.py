"""Filter, deduplicate, mix and tokenize text corpora for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless
documented otherwise:

- null text is treated as empty, and long text is never truncated;
- every input row produces a result, including duplicate rows and rows with null or duplicate ids;
- where order matters, rows are sorted by ``doc_id`` with nulls last, with ties broken by text;
- extra columns are ignored regardless of name, and functions that return documents pass them
  through unchanged;
- empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""
