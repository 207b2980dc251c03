"""Prepare text corpora for training language models: filter, deduplicate, scrub and tokenize.

Nothing else in the library depends on this package.
"""
