"""quarry: chat-service analytics, search, features and models as Spark jobs.

Every job is a function from DataFrames to a DataFrame. Jobs that read the
service's tables take ``(spark, tables_dir)`` and load Parquet from that
folder; the operators underneath take DataFrames and column names only.
"""

__all__ = ["session"]
