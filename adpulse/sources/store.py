"""The warehouse: the event store and the reporting rollups as Parquet folders.

Layout under one root folder::

    raw/events/event_date=D/load_id=L/     clean events (all sources)
    raw/replaced/load_id=L/                 stored events that a better copy in load L replaced
    raw/rejected/load_id=L/                 rejected landing rows with reasons
    raw/repaired/                           source positions of rows taken out of quarantine
    raw/ingestion_log/load_id=L/            one audit row per consumed record
    transformed/campaign_metrics/           daily rollup
    transformed/hourly_stats/               hourly rollup (date of the hour)
    transformed/publisher_metrics/          publisher daily rollup
    transformed/advertiser_summary/         advertiser daily rollup
    state/adopted/                          rollup rows as they were taken over
    marks/extract/                          high marks of loaded extract windows

Loads are written by dynamic partition overwrite. A writer names its load (a
stream batch, a feed run, a window), so rerunning the same load replaces
exactly what it wrote before and never doubles it; other loads' partitions
stay. An event that a load replaces is not rewritten: the load lists it, and
readers leave it out. Rollups are tables by date (``sources.dated_table``):
merges rewrite only the dates they touch and take effect whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse import schemas
from adpulse.functions.joins import present_in
from adpulse.operators.merge import merge_keyed
from adpulse.sources.dated_table import DatedTable
from adpulse.sources.gathering import gathered

EVENT_STORE = T.StructType(
    schemas.CLEAN_EVENTS.fields
    + [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)

# A replaced event as it was stored, and the load that stored it.
REPLACED = T.StructType(
    [T.StructField("stored_by", T.StringType()) if f.name == "load_id" else f for f in EVENT_STORE.fields]
    + [T.StructField("load_id", T.StringType())]
)

REJECTED = T.StructType(
    schemas.LANDING_EVENTS.fields
    + [
        T.StructField("reasons", T.ArrayType(T.StringType())),
        T.StructField("source_position", T.StringType()),
        T.StructField("load_id", T.StringType()),
    ]
)

LOG_STORE = T.StructType(schemas.INGESTION_LOG.fields + [T.StructField("load_id", T.StringType())])


def _with_date(schema: T.StructType) -> T.StructType:
    if "date" in schema.fieldNames():
        return schema
    return T.StructType(schema.fields + [T.StructField("date", T.DateType())])


ROLLUPS = {
    "campaign_metrics": (schemas.DAILY_METRICS, ["campaign_id", "date"]),
    "hourly_stats": (_with_date(schemas.HOURLY_STATS), ["campaign_id", "hour"]),
    "publisher_metrics": (schemas.PUBLISHER_METRICS, ["campaign_id", "publisher_id", "date"]),
    "advertiser_summary": (schemas.ADVERTISER_SUMMARY, ["advertiser_id", "date"]),
}

# Kept current like the rollups, but read by other jobs only: a mergeable sketch of the devices.
SUMMARIES = {
    "device_sketches": (
        T.StructType([schemas.DAILY_METRICS["campaign_id"], T.StructField("devices", T.BinaryType()), schemas.DAILY_METRICS["date"]]),
        ["campaign_id", "date"],
    ),
}
DATED = ROLLUPS | SUMMARIES

# Per-load partial aggregates (see operators.partials), one table for every
# kind, stored by kind, date and load id. Each kind fills the key columns it
# needs and leaves the others null.
PARTIAL_KINDS = ["daily", "hourly", "publisher", "advertiser", "device_days", "advertiser_campaigns"]
PARTIALS = T.StructType(
    [
        T.StructField("campaign_id", T.StringType()),
        T.StructField("advertiser_id", T.StringType()),
        T.StructField("publisher_id", T.StringType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("hour", T.TimestampType()),
        T.StructField("impressions", T.LongType()),
        T.StructField("clicks", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("spend", schemas.SPEND),
        T.StructField("ctv_impressions", T.LongType()),
        T.StructField("kind", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("load_id", T.StringType()),
    ]
)

MARKS = T.StructType(
    [
        T.StructField("low", T.TimestampType()),
        T.StructField("high", T.TimestampType()),
        T.StructField("rows", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

class Warehouse:
    """Paths, readers and idempotent writers of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths -----------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def events_path(self) -> str:
        return self.path("raw", "events")

    @property
    def rejected_path(self) -> str:
        return self.path("raw", "rejected")

    @property
    def log_path(self) -> str:
        return self.path("raw", "ingestion_log")

    @property
    def replaced_path(self) -> str:
        return self.path("raw", "replaced")

    @property
    def repaired_path(self) -> str:
        return self.path("raw", "repaired")

    def rollup_path(self, name: str) -> str:
        return self.path("transformed" if name in ROLLUPS else "state", name)

    def rollup_table(self, name: str) -> DatedTable:
        return DatedTable(self.spark, self.rollup_path(name), DATED[name][0])

    def adopted_table(self, name: str) -> DatedTable:
        """The rows of a rollup as they were taken over."""
        return DatedTable(self.spark, self.path("state", "adopted", name), DATED[name][0])

    @property
    def partials_path(self) -> str:
        return self.path("state", "partials")

    @property
    def marks_path(self) -> str:
        return self.path("marks", "extract")

    # creation ----------------------------------------------------------------
    def _create(self, path: str, schema: T.StructType, partition_cols: list[str]) -> None:
        """Appending no rows creates a missing table and leaves an existing one as it is."""
        empty = self.spark.createDataFrame([], schema)
        empty.write.mode("append").partitionBy(*partition_cols).parquet(path)

    def init_tables(self) -> list[tuple[str, str, str]]:
        """Create every table that does not exist yet; returns (namespace, table, path)."""
        for ns, name, path, schema, parts in self._tables():
            if ns == "transformed":
                self.rollup_table(name).create()
            else:
                self._create(path, schema, parts)
        return [(ns, name, path) for ns, name, path, _, _ in self._tables()]

    def _tables(self) -> list[tuple[str, str, str, T.StructType, list[str]]]:
        """(namespace, table, path, schema, partition columns) of every table."""
        tables = [
            ("raw", "events", self.events_path, EVENT_STORE, ["event_date", "load_id"]),
            ("raw", "rejected", self.rejected_path, REJECTED, ["load_id"]),
            ("raw", "ingestion_log", self.log_path, LOG_STORE, ["load_id"]),
        ]
        for name, (schema, _) in ROLLUPS.items():
            tables.append(("transformed", name, self.rollup_path(name), schema, ["date"]))
        tables.append(("state", "partials", self.partials_path, PARTIALS, ["kind", "date", "load_id"]))
        tables.append(("marks", "extract", self.marks_path, MARKS, []))
        return tables

    def register_catalog(self, raw_db: str = "raw", reporting_db: str = "transformed") -> None:
        """Expose the tables in the session catalog under the two namespaces."""
        self.init_tables()
        for namespace, name, path, schema, parts in self._tables():
            database = {"raw": raw_db, "transformed": reporting_db}.get(namespace)
            if not database:
                continue
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) USING parquet "
                f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'"
            )
            if namespace == "raw":
                self.spark.catalog.recoverPartitions(f"{database}.{name}")
                continue
            for day, location in self.rollup_table(name).locations().items():
                part = f"PARTITION (date = '{day}')"
                self.spark.sql(f"ALTER TABLE {database}.{name} ADD IF NOT EXISTS {part} LOCATION '{location}'")
                self.spark.sql(f"ALTER TABLE {database}.{name} {part} SET LOCATION '{location}'")

    # readers -----------------------------------------------------------------
    def events(self, rerun: str | None = None) -> DataFrame:
        """Stored events, without those that a better copy replaced.

        ``rerun`` names a load about to be written again: its own rows, and what it
        replaced, are as if it had not run.
        """
        rows = self.spark.read.schema(EVENT_STORE).parquet(self.events_path)
        gone = self.replaced()
        if rerun is not None:
            rows = rows.where(F.col("load_id") != F.lit(rerun))
            gone = gone and gone.where(F.col("load_id") != F.lit(rerun))
        if gone is None:
            return rows
        return rows.join(gone.select("event_id", F.col("stored_by").alias("load_id")), ["event_id", "load_id"], "left_anti").select(*rows.columns)

    def replaced(self) -> DataFrame | None:
        """Stored events that other loads replaced; None if there never were any."""
        if not self._files().globStatus(self._hadoop_path(f"{self.replaced_path}/load_id=*")):
            return None
        return self.spark.read.schema(REPLACED).parquet(self.replaced_path)

    def clean_events(self) -> DataFrame:
        """Stored events with the clean-event columns and their event date."""
        return self.events().select(*schemas.CLEAN_EVENT_COLUMNS, "event_date")

    def rejected(self) -> DataFrame:
        """Quarantined rows that still break a rule."""
        rows = self._quarantine()
        if not self._files().globStatus(self._hadoop_path(f"{self.repaired_path}/*.parquet")):
            return rows
        repaired = self.spark.read.schema("source_position string").parquet(self.repaired_path)
        return rows.join(repaired, "source_position", "left_anti").select(*rows.columns)

    def _quarantine(self) -> DataFrame:
        return self.spark.read.schema(REJECTED).parquet(self.rejected_path)

    def release(self, rows: DataFrame) -> None:
        """Take repaired rows, known by their source position, out of quarantine."""
        rows.select("source_position").write.mode("append").parquet(self.repaired_path)

    def ingestion_log(self) -> DataFrame:
        """One row per consumed record. A record whose event was replaced later is a skipped one."""
        log, gone = self.spark.read.schema(LOG_STORE).parquet(self.log_path), self.replaced()
        if gone is None:
            return log
        position = ["kafka_partition", "kafka_offset"]
        lost = gone.where(F.col("kafka_partition").isNotNull()).select(*position, F.lit("skipped").alias("_now")).distinct()
        status = F.when(F.col("status") == "success", F.coalesce("_now", "status")).otherwise(F.col("status")).alias("status")
        return log.join(lost, position, "left").select(*[status if c == "status" else log[c] for c in log.columns])

    def rollup(self, name: str) -> DataFrame:
        base = schemas.HOURLY_STATS if name == "hourly_stats" else DATED[name][0]
        return self.rollup_table(name).read().select(*base.fieldNames())

    def marks(self) -> DataFrame:
        return self.spark.read.schema(MARKS).parquet(self.marks_path)

    def partials(self) -> DataFrame:
        return self.spark.read.schema(PARTIALS).parquet(self.partials_path)

    def partial(self, kind: str, dates: list[dt.date]) -> DataFrame:
        """Partial rows of one kind and some dates, over all loads.

        Only the folders of those dates are listed (a glob under the kind's
        folder), so reading stays cheap however many loads the table holds.
        """
        if not dates:
            return self.spark.createDataFrame([], PARTIALS)
        glob = f"{self.partials_path}/kind={kind}/date={{{','.join(str(d) for d in sorted(set(dates)))}}}"
        return self._read_glob(PARTIALS, self.partials_path, glob)

    def load_events(self, load_id: str) -> DataFrame:
        """Events stored under one load id; only that load's folders are listed."""
        glob = f"{self.events_path}/event_date=*/load_id={load_id}"
        return self._read_glob(EVENT_STORE, self.events_path, glob)

    def _read_glob(self, schema: T.StructType, base: str, glob: str) -> DataFrame:
        """Rows of the folders matching ``glob``; none matching reads as empty."""
        try:
            return self.spark.read.schema(schema).option("basePath", base).parquet(glob)
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    # writers -----------------------------------------------------------------
    def write_events(self, events: DataFrame, load_id: str) -> None:
        """Store events under one load id, partitioned by UTC event date.

        Rewriting the same load id replaces that load's files only. Rows are
        gathered by date, and Spark splits a busy date over several tasks. Files
        are sorted by campaign, so campaign filters can skip row groups.
        """
        rows = events
        for c in ["kafka_partition", "kafka_offset"]:
            if c not in rows.columns:
                rows = rows.withColumn(c, F.lit(None).cast(EVENT_STORE[c].dataType))
        if "event_date" not in rows.columns:
            rows = rows.withColumn("event_date", F.to_date("timestamp"))
        (
            gathered(rows, "event_date")
            .withColumn("load_id", F.lit(load_id))
            .select(*EVENT_STORE.fieldNames())
            .sortWithinPartitions("event_date", "campaign_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("event_date", "load_id")
            .parquet(self.events_path)
        )

    def write_replaced(self, rows: DataFrame, load_id: str) -> None:
        """List stored events that a load replaces, instead of what it listed before."""
        (
            rows.withColumnRenamed("load_id", "stored_by").withColumn("load_id", F.lit(load_id))
            .select(*REPLACED.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.replaced_path)
        )

    def write_partials(self, frames: dict[str, DataFrame], load_id: str) -> None:
        """Store one load's partial rows of every kind in one job, replacing
        that load's earlier ones. Their device ids come packed."""
        rows = None
        for kind, frame in frames.items():
            part = frame
            for f in PARTIALS.fields:
                if f.name not in part.columns and f.name not in ("kind", "load_id"):
                    part = part.withColumn(f.name, F.lit(None).cast("binary" if f.name == "device_id" else f.dataType))
            part = part.withColumn("kind", F.lit(kind)).withColumn("load_id", F.lit(load_id))
            part = part.select(*PARTIALS.fieldNames())
            rows = part if rows is None else rows.unionByName(part)
        (
            gathered(rows, "kind", "date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", "zstd")
            .partitionBy("kind", "date", "load_id")
            .parquet(self.partials_path)
        )

    def write_rejected(self, rejected: DataFrame, load_id: str) -> None:
        """Quarantine rejected rows under one load id.

        Rows carrying a ``source_position`` already quarantined by another
        load are skipped, so re-reading the same landing files adds nothing.
        """
        if "source_position" in rejected.columns:
            others = self._quarantine().where(
                (F.col("load_id") != F.lit(load_id)) & F.col("source_position").isNotNull()
            )
            seen = present_in(others, rejected, ["source_position"])
            rejected = rejected.join(seen, on="source_position", how="left_anti")
        else:
            rejected = rejected.withColumn("source_position", F.lit(None).cast("string"))
        (
            rejected.withColumn("load_id", F.lit(load_id))
            .select(*REJECTED.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.rejected_path)
        )

    def write_log(self, log_rows: DataFrame, load_id: str) -> None:
        (
            log_rows.withColumn("load_id", F.lit(load_id))
            .select(*LOG_STORE.fieldNames())
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_id")
            .parquet(self.log_path)
        )

    def taken_ids(self, events: DataFrame, load_id: str | None) -> DataFrame:
        """Ids of ``events`` that other loads have already stored.

        Only the store's id column is read.
        """
        return present_in(self.events(rerun=load_id), events, ["event_id"])

    def logged_positions(self, records: DataFrame, load_id: str) -> DataFrame:
        """Topic positions of ``records`` that other loads have already logged."""
        log = self.ingestion_log().where(
            (F.col("load_id") != F.lit(load_id)) & F.col("kafka_partition").isNotNull()
        )
        return present_in(log, records, ["kafka_partition", "kafka_offset"])

    def _date_column(self, name: str, rows: DataFrame) -> Column:
        if name == "hourly_stats":
            return F.to_date(rows["hour"])
        return rows["date"]

    def _rollup_rows(self, name: str, rows: DataFrame) -> DataFrame:
        return rows.withColumn("date", self._date_column(name, rows)).select(*DATED[name][0].fieldNames())

    def overwrite_rollup(self, name: str, rows: DataFrame) -> None:
        """Replace a whole rollup table with ``rows``."""
        rows = self._rollup_rows(name, rows)
        self.rollup_table(name).change(lambda _: rows)

    def adopt_rollup(self, name: str, rows: DataFrame) -> None:
        """Take over an existing rollup table (one row per key) as the stored state."""
        rows = self._rollup_rows(name, rows).dropDuplicates(DATED[name][1])
        self.adopted_table(name).change(lambda _: rows)
        self.rollup_table(name).change(lambda _: self.adopted_table(name).read())

    def merge_rollup(
        self, name: str, fresh: DataFrame, dates: list[dt.date] | None = None, emptied: DataFrame | None = None
    ) -> list[dt.date]:
        """Upsert fresh rows by key, rewriting only the date partitions they touch.

        Stored keys of those dates without a fresh row keep every value. ``dates``
        (the dates the fresh rows cover) may be given; otherwise they are read from the
        fresh rows, one value per calendar day. ``emptied`` lists keys that have lost
        their last event: they get back the row that was taken over, or none. Returns
        the dates rewritten.
        """
        _, keys = DATED[name]
        fresh = self._rollup_rows(name, fresh).persist(StorageLevel.MEMORY_AND_DISK)

        def merged(stored: DataFrame) -> DataFrame:
            if emptied is None:
                return merge_keyed(stored, fresh, keys)
            back = self.adopted_table(name).read(dates).join(emptied, keys, "left_semi")
            return merge_keyed(stored.join(emptied, keys, "left_anti"), fresh, keys).unionByName(back)

        try:
            if dates is None:
                dates = sorted(r[0] for r in fresh.select("date").distinct().collect())
            if dates:
                self.rollup_table(name).change(merged, dates)
            return dates
        finally:
            fresh.unpersist()

    def _hadoop_path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _files(self):
        return self._hadoop_path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def record_mark(self, low: dt.datetime, high: dt.datetime, rows: int, loaded_at: dt.datetime) -> None:
        mark = self.spark.createDataFrame([(low, high, rows, loaded_at)], MARKS)
        mark.coalesce(1).write.mode("append").parquet(self.marks_path)

    def window_loaded(self, low: dt.datetime, high: dt.datetime) -> bool:
        """True when a window ending at or after ``high`` was loaded from ``low`` or earlier."""
        hit = self.marks().where((F.col("low") <= F.lit(low)) & (F.col("high") >= F.lit(high))).limit(1)
        return len(hit.collect()) > 0
