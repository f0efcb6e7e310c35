"""Preparation of text for training language models.

Operators over ``documents`` (doc_id, text, ...), ``pages`` (page_id, url, html) and
``benchmark`` (item_id, text). Each module holds one operator; ``queries`` applies them to
a folder of tables. Text is never cut or sampled, and every operator accepts NULLs, empty
texts, repeated rows, empty tables and extra columns.
"""
