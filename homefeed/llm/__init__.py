"""Text corpus preparation for language-model training: filtering, mixing, formatting and packing.

Nothing else in the library depends on this package; its README describes the operators. Document
operators read ``doc_id`` and ``text`` and ignore all other columns, regardless of name. Most scan
their input more than once, so pass a materialized table rather than an expensive query plan.
"""
