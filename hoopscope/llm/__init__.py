"""Operators for preparing text and embedding corpora for language-model training.

Nothing outside this subpackage imports it.  Each module holds one operator;
``queries`` applies them to a folder of stored tables.
"""
