"""dinehouse: a Spark-native analytics warehouse for a restaurant chain.

Raw change-capture records and daily source snapshots go in; masked,
history-keeping dimensions, order-line facts, daily and trailing summaries
and 25 daily reports come out.  Every layer is a plain function from
DataFrames to a DataFrame, so the same code serves a one-off backfill, a
daily run and a test on a handful of rows.
"""

__version__ = "0.1.0"
