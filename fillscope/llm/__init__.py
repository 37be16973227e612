"""Text corpus preprocessing for language model training.

Operators take DataFrames with fixed column names, usually an integer ``doc_id`` and a ``text``,
and return DataFrames. Multi-pass operators run their earlier passes eagerly and materialize the
results in the shared scratch directory. Nothing else in the library depends on this subpackage.
"""
