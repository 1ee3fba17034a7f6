"""Operators for preparing text corpora for language-model training.

Each module holds one operator over a documents table (``doc_id``, ``text`` and any further
columns).  ``orderlens.llm.jobs`` has one job per operator: ``(spark, folder) -> DataFrame``.
"""
