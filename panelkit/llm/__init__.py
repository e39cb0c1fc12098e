"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a table of documents (or dialogues): secret
scanning, line and passage deduplication, language identification, token
records, near-duplicate components, benchmark decontamination, quality rules,
dialogue rendering and packing. ``queries`` runs each of them over the tables
of a folder with production parameters.
"""
