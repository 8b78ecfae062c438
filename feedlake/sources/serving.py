"""Relational serving tables: their DDL, conforming rows to it, and the sinks.

The serving tables are append-only and keyless. Rows are conformed before any
append: columns are matched by name, cast to the DDL types and put in DDL order,
columns the DDL has but the rows lack are added as null, a column the DDL lacks
is an error (Spark's ``DataFrame.to`` would drop it silently), and rows with a
string longer than its VARCHAR limit are kept out and reported.

Two sinks share one small interface: ``JdbcSink`` appends over a JDBC connection
(PostgreSQL in production) and ``TableSink`` keeps each serving table as a Parquet
table partitioned by day, for environments without a database.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.operators.sizing import balanced_for_write, dealt_for_write
from feedlake.sources.snapshots import write_days

S, L, D, I, B, TS = (T.StringType(), T.LongType(), T.DoubleType(), T.IntegerType(),
                     T.BooleanType(), T.TimestampType())
NTZ = T.TimestampNTZType()


@dataclass(frozen=True)
class ServingColumn:
    name: str
    type: T.DataType
    max_chars: int | None = None


# Serving table DDL, in column order: (name, type, VARCHAR limit). FLOAT columns of
# the database are 64-bit; TIMESTAMP columns have no zone.
SERVING_DDL: dict[str, list[ServingColumn]] = {
    "weather": [
        ServingColumn("city", S, 50), ServingColumn("forecast_hour", NTZ), ServingColumn("temp_c", D),
        ServingColumn("precipitation_mm", D), ServingColumn("current_temp_c", D), ServingColumn("current_windspeed_kmh", D),
        ServingColumn("wind_direction_deg", D), ServingColumn("weather_code", I),
        ServingColumn("weather_description", S, 50), ServingColumn("is_day", I), ServingColumn("observation_time", NTZ),
        ServingColumn("latitude", D), ServingColumn("longitude", D), ServingColumn("timezone", S, 50),
        ServingColumn("elevation", D), ServingColumn("ingestion_date", S, 20), ServingColumn("ingested_at", TS),
    ],
    "news": [
        ServingColumn("article_id", S, 100), ServingColumn("title", S), ServingColumn("description", S), ServingColumn("url", S),
        ServingColumn("source", S, 100), ServingColumn("source_name", S, 100), ServingColumn("source_priority", I),
        ServingColumn("language", S, 20), ServingColumn("country", S, 100), ServingColumn("category", S, 100),
        ServingColumn("keywords", S), ServingColumn("published_at", TS), ServingColumn("is_duplicate", B),
        ServingColumn("ingestion_date", S, 20), ServingColumn("ingested_at", TS),
    ],
    "crypto": [
        ServingColumn("coin_id", S, 50), ServingColumn("symbol", S, 20), ServingColumn("name", S, 50), ServingColumn("price_usd", D),
        ServingColumn("market_cap", L), ServingColumn("rank", L), ServingColumn("volume_24h", L), ServingColumn("high_24h", D),
        ServingColumn("low_24h", D), ServingColumn("price_change_24h", D), ServingColumn("price_change_24h_pct", D),
        ServingColumn("circulating_supply", D), ServingColumn("total_supply", D), ServingColumn("max_supply", D),
        ServingColumn("ath", D), ServingColumn("ath_change_percentage", D), ServingColumn("ath_date", TS),
        ServingColumn("last_updated", TS), ServingColumn("roi_pct", D), ServingColumn("ingestion_date", S, 20),
        ServingColumn("ingested_at", TS),
    ],
    "countries": [
        ServingColumn("country_name", S, 100), ServingColumn("official_name", S, 200), ServingColumn("region", S, 50),
        ServingColumn("subregion", S, 100), ServingColumn("population", L), ServingColumn("area", D),
        ServingColumn("primary_timezone", S, 50), ServingColumn("flag_url", S), ServingColumn("ingestion_date", S, 20),
        ServingColumn("ingested_at", TS),
    ],
}

#: Cleaned columns that the serving tables name differently.
RENAMES = {"countries": {"ingestion_timestamp": "ingested_at"}}


def serving_schema(table: str) -> T.StructType:
    return T.StructType([T.StructField(c.name, c.type, True) for c in SERVING_DDL[table]])


def conform(df: DataFrame, table: str) -> DataFrame:
    """Rows of ``df`` shaped to serving table ``table``: names, order and types of its
    DDL, absent columns as null. Raises ``ValueError`` for a column the table lacks."""
    ddl = SERVING_DDL[table]
    for old, new in RENAMES.get(table, {}).items():
        if old in df.columns:
            df = df.withColumnRenamed(old, new)
    known = {c.name for c in ddl}
    unknown = [c for c in df.columns if c not in known]
    if unknown:
        raise ValueError(f"columns {unknown} are not in serving table {table}")
    return df.select([
        (F.col(c.name) if c.name in df.columns else F.lit(None)).cast(c.type).alias(c.name) for c in ddl])


def within_limits(table: str) -> Column:
    """True when every string of a conformed row fits its VARCHAR limit (null fits)."""
    ok = F.lit(True)
    for c in SERVING_DDL[table]:
        if c.max_chars is not None:
            ok = ok & F.coalesce(F.length(c.name) <= c.max_chars, F.lit(True))
    return ok


def length_violations(df: DataFrame, table: str) -> DataFrame:
    """Per column and day: values longer than the column's VARCHAR limit, and the
    longest length."""
    limited = [c for c in SERVING_DDL[table] if c.max_chars is not None and c.name in df.columns]
    cells = df.select("ingestion_date", F.explode(F.array(*[
        F.struct(F.lit(c.name).alias("column_name"), F.length(c.name).alias("len"),
                 F.lit(c.max_chars).alias("lim")) for c in limited])).alias("c"))
    over = cells.where(F.col("c.len") > F.col("c.lim"))
    return (over.groupBy(F.lit(table).alias("table_name"), F.col("c.column_name").alias("column_name"),
                         "ingestion_date")
            .agg(F.count(F.lit(1)).alias("violations"), F.max("c.len").cast("int").alias("max_length")))


class Sink:
    """Where serving tables live. Appends are per table; counts are per day."""

    def day_counts(self, spark: SparkSession, table: str) -> dict[str, int]:
        raise NotImplementedError

    def append(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def replace_days(self, df: DataFrame, table: str, days: Sequence[str]) -> None:
        """Put the rows of ``df`` in place of all rows of ``days``."""
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass
class JdbcSink(Sink):
    """Serving tables in a relational database reached over JDBC.

    Spark cannot delete over JDBC, so replacing days needs ``execute``, which runs one SQL
    statement in the database. A replacement that stops midway has to be repeated.
    """

    url: str
    properties: dict = field(default_factory=dict)
    batch_size: int = 10_000
    num_partitions: int | None = None
    execute: Callable[[str], object] | None = None

    def day_counts(self, spark, table):
        q = f"(SELECT ingestion_date, COUNT(*) AS n FROM {table} GROUP BY ingestion_date) AS c"
        return {r[0]: r[1] for r in spark.read.jdbc(self.url, q, properties=self.properties).collect()}

    def append(self, df, table):
        append_jdbc(df, self.url, table, self.properties, self.batch_size, self.num_partitions)

    def replace_days(self, df, table, days):
        if self.execute is None:
            raise ValueError("replacing days needs a function that executes SQL in the database")
        quoted = ", ".join("'" + day.replace("'", "''") + "'" for day in days)
        self.execute(f"DELETE FROM {table} WHERE ingestion_date IN ({quoted})")
        self.append(df, table)

    def read(self, spark, table):
        return spark.read.jdbc(self.url, table, properties=self.properties)


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 10_000, num_partitions: int | None = None) -> None:
    """Append ``df`` to relational table ``table`` (columns matched by name).

    Each Spark partition writes in its own transaction with batched inserts;
    ``num_partitions`` caps concurrent connections to the database.
    """
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode="append", properties=props)


@dataclass
class TableSink(Sink):
    """Serving tables kept as Parquet tables under ``root``, partitioned by day."""

    root: str

    def _path(self, table):
        return f"{self.root.rstrip('/')}/{table}"

    def day_counts(self, spark, table):
        try:
            df = self.read(spark, table)
            return {r[0]: r[1] for r in df.groupBy("ingestion_date").count().collect()}
        except Exception as e:  # the table has not been created yet
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return {}
            raise

    def append(self, df, table):
        balanced_for_write(df, "ingestion_date").write.mode("append").partitionBy("ingestion_date").parquet(
            self._path(table))

    def replace_days(self, df, table, days):
        write_days(dealt_for_write(df, "ingestion_date"), self._path(table), days, name=f"serving_{table}", dealt=True)

    def read(self, spark, table):
        schema = serving_schema(table)
        return (spark.read.schema(schema).option("basePath", self._path(table))
                .parquet(self._path(table)).select(*schema.fieldNames()))
