"""Operators that prepare text corpora for training language models.

Documents are rows of ``doc_id`` (an integer) and ``text``. Each operator reads only its documented
columns, so other columns may have any name, and returns an empty result for empty input. Handling
of nulls and duplicate rows is documented per operator.

The rest of the library does not depend on this package.
"""
