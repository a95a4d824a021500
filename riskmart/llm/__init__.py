"""Preparing text corpora for language-model training.

Every operator takes a documents table (an integer ``doc_id`` and a ``text``; other columns are
ignored unless stated) and works on whole texts.  Operators whose work is per text run as Arrow
batches inside Spark tasks; whatever documents must agree on goes through Spark shuffles.
"""
