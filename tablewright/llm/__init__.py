"""Prepare text corpora for language model training: filter, deduplicate, mix, tokenize, pack.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Throughout this package, words
are delimited by ASCII whitespace, null text is treated as empty, and invalid UTF-8 bytes are read
as U+FFFD. Documents are processed whole, in batches of a few megabytes, so task memory scales with
the longest document rather than the size of the corpus.
"""
