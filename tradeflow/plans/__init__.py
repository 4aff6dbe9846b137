"""Ready-made jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the trade tables (see ``tradeflow.sources.tables``).
"""
