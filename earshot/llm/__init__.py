"""Operators that prepare text for training language models.

All operators follow these conventions:

- Documents have the columns ``doc_id`` and ``text``. Other columns are ignored unless listed in
  ``keep``. A result column overwrites a passthrough column with the same name.
- Null text is treated as an empty string. Texts are always processed in full.
- Row-wise operators return one row per input row, including duplicates and null ids.
- Operators that compare documents return one row per id; see :func:`earshot.llm.corpus.prepare_documents`.
"""

from earshot.session import register_pickle_by_value

register_pickle_by_value(__name__)
