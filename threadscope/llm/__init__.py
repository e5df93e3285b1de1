"""Corpus operators for language-model training data.

Each module holds one operator as ``DataFrame -> DataFrame`` functions;
``jobs`` applies them to a folder of landed tables. Text work runs inside
Arrow batches on whole columns (``text_arrays``), so Spark partitions, shuffles
and retries it like any other stage.
"""
