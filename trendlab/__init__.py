"""Hashtag trend analytics on Spark.

Finds hashtags that are accelerating, not only popular, in a table or a
stream of short social posts: filters and publishes posts as wire messages,
decodes messages, extracts hashtags and countries, scores sentiment on
columns, aggregates over event-time sliding windows per hashtag and country,
and derives velocity, momentum, a trend score in [0, 1] and a trend type,
with reports over the results.

Modules:
    schema       fixed input and result schemas
    sources      batch readers of the tables
    functions    Column -> Column building blocks (text, scoring)
    operators    DataFrame -> DataFrame steps (ingest, messages, sentiment,
                 windows, momentum, trends, serve, reports)
    plans        whole jobs over a folder of tables
    streaming    the same jobs on Structured Streaming
"""
