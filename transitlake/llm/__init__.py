"""Jobs that prepare text corpora for training language models.

Everything here works on tables of documents, web pages, benchmark items and
conversations; nothing else in the library depends on this subpackage.
"""
