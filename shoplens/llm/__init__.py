"""Training-data preparation: deduplication, extraction, scoring, packing and search.

Every module offers DataFrame functions over tables of documents, pages or
embeddings. ``jobs`` applies them to the tables of a data folder.
"""
