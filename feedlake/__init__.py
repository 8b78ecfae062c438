"""feedlake: Spark-native processing of daily raw API feeds.

Four feeds (weather forecasts, news articles, coin markets and country facts) land
as raw JSON documents. feedlake parses them with declared schemas, flattens,
validates, labels and rounds them into cleaned day snapshots, keeps current and
versioned views of them, audits the raw zone, and publishes the cleaned rows to
relational serving tables. Every step is a DataFrame transformation, so Spark plans,
partitions and scales the work.

Layout:

- ``functions``: column expressions (casts, rounding, timestamp parsing, labels,
  list flattening, distances, time-zone rules, JSON kinds).
- ``operators``: reusable DataFrame operators (unnesting, rules, latest-row upserts,
  version histories, top-k, rollups, similarity search, connected components,
  sketches).
- ``sources``: reading the raw tables, the raw zone, day snapshots and the
  relational serving sink.
- ``plans``: the four cleaning pipelines and the analytical jobs built on them.
- ``streaming``: Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
