"""geomarts: geo-analytics marts for a social network's event log, built on Spark.

The library places each event of a date-partitioned log (messages, reactions and
subscriptions) in its nearest city and derives three marts from it: a per-user
profile, weekly and monthly activity per city, and friend recommendations for
nearby users who share a channel. Every step is a function from DataFrames to
DataFrames made of Spark built-ins, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
