"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames of documents (or pages, or
embeddings) and runs as Spark jobs; none of them needs the warehouse part of
the library. A module holds one operator and, at its end, the job that
applies it to a folder of tables.
"""
