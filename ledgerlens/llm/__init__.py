"""Training-data operators: preparing a text corpus for language models, as Spark jobs.

Each module holds one operator with a general interface and one job ``(spark, root)``
that applies it to a whole table.
"""
