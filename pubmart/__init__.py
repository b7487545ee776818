"""pubmart: a Spark-native warehouse builder for scholarly-publication feeds.

Paged work records are cleaned, flattened and merged into a seven-table
dimensional warehouse (three dimensions, one fact, three bridges) that keeps
the affiliation history of every author, and then analysed and verified, all
with DataFrame, SQL and Structured Streaming operations.
"""

__version__ = "0.1.0"
