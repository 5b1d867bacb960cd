"""Text corpus preprocessing for language model training: filtering, deduplication, redaction and tokenization.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``. Row-level operators
preserve all input columns and add their own, overwriting any with the same names. Operators that compare documents
with each other read only ``doc_id`` and ``text``.
"""
