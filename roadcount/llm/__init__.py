"""Preparing text corpora for language models: counting and storing tokens, finding
personal data, scoring quality, and removing copies, repeated passages and benchmark
texts. Each module holds one operator on DataFrames and a thin form taking
``(spark, folder)``, where ``folder`` holds the input tables as ``{name}.parquet``.

Texts are worked on in Arrow batches inside Spark tasks. A null text counts as empty
everywhere, and columns that an operator does not know are ignored.
"""
