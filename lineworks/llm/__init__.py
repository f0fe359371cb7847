"""Preparation of text corpora for training language models.

Operators over tables of documents, web pages and conversations: duplicate
passages, lines and documents, benchmark leaks, licence notices, language
identification, exact ranked search, web archives, sequence packing and chat
formatting.  Each module holds one operator with its own interface; ``queries``
applies them to a folder of corpus tables.
"""
