"""Preparing text corpora for language-model training: filtering, deduplication,
mixing, tokenising and search.

Every operator takes DataFrames and returns DataFrames.  Jobs over a folder of
tables are in ``vintage.llm.jobs``.  The rest of the library does not use this package.
"""
