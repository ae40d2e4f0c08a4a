"""Operators for preparing text and embedding corpora for model training.

Each module holds one operator with a general DataFrame interface; ``queries`` applies
them to a folder of tables and derives the report columns.
"""
