"""reviewlens: business-review analytics on Spark.

Reads a business table and a review table (Parquet, any DataFrame, or the
raw `::`-delimited text files) and answers questions about them with
built-in DataFrame operations: which categories occur in a place, who
reviewed businesses there, which businesses rate best, plus data-quality
reports, estimates, a rating model and streaming versions over a feed of
review changes.
"""

__version__ = "0.1.0"
