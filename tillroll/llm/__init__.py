"""Operators that prepare text for training language models.

Each module holds one operator on a table of documents: tokenising, near- and
exact-duplicate removal, sharding, fingerprints, toxicity, benchmark
decontamination, language-model scores and token storage.  ``jobs`` runs them
over whole tables.  Nothing else in the library depends on this package.
"""
