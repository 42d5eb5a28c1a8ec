"""quarry: text, feature, model and stream jobs written as plain functions over Spark DataFrames.

Sub-packages:

- ``functions``  column expressions (tokenizing, UTF-16 lengths, markup text, vectors).
- ``sources``    readers and writers (text folders, sparse text, Kafka and socket streams).
- ``operators``  reusable DataFrame operators (word counts, gap-free indexes,
  dictionaries, TF-IDF, SVD, models and metrics, caller-supplied Python functions).
- ``streaming``  micro-batch jobs on Structured Streaming.
- ``plans``      the jobs themselves: one function per job taking ``(spark, tables_dir)``.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans"]
