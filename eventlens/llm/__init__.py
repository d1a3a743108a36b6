"""Preparing text corpora and embeddings for model training.

Every module holds one operator over DataFrames; ``jobs`` applies them to a folder of
tables. Operators that need byte-level work run NumPy over Arrow batches inside Spark
tasks (``words`` and ``packs`` hold the shared parts); Spark does all partitioning,
shuffling, joining and aggregating.
"""
