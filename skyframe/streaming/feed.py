"""Flight message feed: validation, de-duplication, alerts and a current flight table.

The feed is read with Structured Streaming from its landing folder.  Progress is
kept in a checkpoint folder, so a stopped job resumes where it stopped; every
sink is exactly-once:

* file sinks (de-duplicated messages, alerts) commit through the streaming
  checkpoint's sink log;
* ``foreachBatch`` sinks write to a folder named by the micro-batch id and then a
  ``_commit_<id>`` marker.  A replayed batch rewrites the same folder, and
  readers only read committed batches.

Current flights
---------------
``FlightState`` keeps an append-only log of flight versions: for every batch the
latest valid message per flight (``icao24``, ``first_seen``), deletes included.
The current table is the latest version per flight whose op is ``upsert``.  Each
batch also writes signed change rows -- -1 for the version a flight leaves, +1
for the one it takes -- so counts over current flights (per airport and day, per
dashboard key, per hourly window) are sums over the change log, updated as
messages, corrections and deletes arrive.  Only the keys a batch touches are
looked up in the log, and no data is dropped for lateness.  Because the newest
version wins by (received_at, msg_id) and a repeated message has the same
version, redeliveries and re-sent batches change nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyframe.functions.codes import ICAO24_LOWER, full_match
from skyframe.sources import fs

# Columns of a feed message, in order.
FEED_COLUMNS = (
    "msg_id", "received_at", "op", "icao24", "flight_id", "first_seen", "last_seen", "dof",
    "adep_p", "ades_p", "registration", "model", "typecode",
)
# The ten flight columns a message carries.
FLIGHT_FIELDS = FEED_COLUMNS[3:]
FLIGHT_KEY = ("icao24", "first_seen")
# Message operations; anything else (case matters) is invalid.
VALID_OPS = ("upsert", "delete")


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the feed's Parquet files.

    ``path`` is a landing folder or a single Parquet file; the schema comes from
    the files' footers.
    """
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.rstrip("/").endswith(".parquet"):
        parent = path.rstrip("/").rsplit("/", 1)[0]
        # A streaming source takes folders or patterns; this pattern matches the named path alone.
        return reader.option("basePath", parent).parquet(path.rstrip("/")[:-1] + "[t]")
    return reader.parquet(path)


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The stream's name in its checkpoint, which survives restarts."""
    return json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]


def validate_messages(feed: DataFrame) -> DataFrame:
    """The feed with ``reason``: NULL for a valid message, else the first failing rule.

    Rules in order: bad_op, bad_icao24, ends_before_start (upserts), no_departure_date (upserts).
    """
    upsert = F.col("op") == "upsert"
    reason = (
        F.when(~F.coalesce(F.col("op").isin(*VALID_OPS), F.lit(False)), "bad_op")
        .when(~F.coalesce(full_match("icao24", ICAO24_LOWER), F.lit(False)), "bad_icao24")
        .when(upsert & (F.col("last_seen") < F.col("first_seen")), "ends_before_start")
        .when(upsert & F.col("dof").isNull(), "no_departure_date")
    )
    return feed.withColumn("reason", reason)


def quarantine(spark: SparkSession, feed: DataFrame, valid_uri: str, quarantine_uri: str) -> DataFrame:
    """Write valid messages (all columns) and failing ones (all columns and reason); return both, tagged."""
    checked = validate_messages(feed)
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(valid_uri)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(quarantine_uri)
    return (
        spark.read.parquet(valid_uri).withColumn("reason", F.lit(None).cast("string"))
        .unionByName(spark.read.parquet(quarantine_uri))
    )


def dedup_messages_stream(spark: SparkSession, feed_path: str, out_uri: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append each distinct msg_id once to ``out_uri``; returns the output table."""
    stream = feed_stream(spark, feed_path, max_files_per_trigger).dropDuplicates(["msg_id"])
    _run(stream.writeStream.format("parquet").option("path", out_uri).outputMode("append"), checkpoint)
    return spark.read.parquet(out_uri)


def unknown_id_alerts_stream(spark: SparkSession, feed_path: str, out_uri: str, checkpoint: str,
                             sentinel: str = "UNKNOWN", max_files_per_trigger: int | None = None) -> DataFrame:
    """Append one alert per distinct upsert message whose id is exactly the sentinel."""
    stream = (
        feed_stream(spark, feed_path, max_files_per_trigger)
        .where((F.col("op") == "upsert") & (F.col("flight_id") == sentinel))
        .dropDuplicates(["msg_id"])
        .select("msg_id", "received_at", "icao24", "first_seen", "adep_p", "ades_p")
    )
    _run(stream.writeStream.format("parquet").option("path", out_uri).outputMode("append"), checkpoint)
    return spark.read.parquet(out_uri)


class BatchLog:
    """Per-batch folders ``<root>/<name>/batch_id=N`` plus ``_commit_[<source>_]N`` markers."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def committed(self) -> list[int]:
        return sorted(int(n.split("_")[-1]) for n in fs.list_names(self.spark, self.root) if n.startswith("_commit_"))

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/{name}/batch_id={batch_id}")

    def commit(self, batch_id: int, source: str = "") -> None:
        fs.touch(self.spark, f"{self.root}/_commit_{source}{batch_id}")

    def has(self, source: str) -> bool:
        """Whether a batch from ``source`` is committed."""
        return any(n.startswith(f"_commit_{source}") for n in fs.list_names(self.spark, self.root))

    def read(self, name: str, schema: str, before: int | None = None, after: int | None = None) -> DataFrame:
        ids = [b for b in self.committed() if (before is None or b < before) and (after is None or b > after)]
        if not ids or not fs.exists(self.spark, f"{self.root}/{name}"):
            return self.spark.createDataFrame([], schema)
        df = self.spark.read.option("basePath", f"{self.root}/{name}").parquet(f"{self.root}/{name}")
        return df.where(F.col("batch_id").isin(ids)).drop("batch_id")


def late_message_report_stream(spark: SparkSession, feed_path: str, state_uri: str, checkpoint: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """received_date, messages, late, late_pct over distinct upserts with a landing time.

    Each batch writes its partial counts per receiving day; the report adds them up.  A
    stream with a new checkpoint adds to the counts of those before it.
    """
    log = BatchLog(spark, state_uri)
    late = F.col("received_at") > F.col("last_seen") + F.expr("INTERVAL 24 HOURS")

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(F.to_date("received_at").alias("received_date")).agg(
            F.count(F.lit(1)).alias("messages"), F.count_if(late).alias("late")
        )
        source = f"{_stream_id(spark, checkpoint)}_{batch_id}_"
        if not log.has(source):
            number = max([-1, *log.committed()]) + 1
            log.write("partials", number, counts)
            log.commit(number, source)

    stream = (
        feed_stream(spark, feed_path, max_files_per_trigger)
        .where((F.col("op") == "upsert") & F.col("last_seen").isNotNull())
        .dropDuplicates(["msg_id"])
    )
    _run(stream.writeStream.foreachBatch(per_batch), checkpoint)
    partials = log.read("partials", "received_date date, messages long, late long")
    return (
        partials.groupBy("received_date")
        .agg(F.sum("messages").cast("long").alias("messages"), F.sum("late").cast("long").alias("late"))
        .withColumn("late_pct", F.col("late") / F.col("messages") * 100)
    )


def _version() -> Column:
    """The order of versions of one flight: received_at, then msg_id."""
    return F.struct(F.col("received_at"), F.col("msg_id"))
_VERSION_SCHEMA = (
    "icao24 string, first_seen timestamp_ntz, received_at timestamp_ntz, msg_id long, op string, "
    "flight_id string, last_seen timestamp_ntz, dof date, adep_p string, ades_p string, "
    "registration string, model string, typecode string"
)
_VERSION_SCHEMA_COLS = [part.strip().split(" ")[0] for part in _VERSION_SCHEMA.split(",")]
_CHANGE_SCHEMA = (
    "sign int, icao24 string, flight_id string, first_seen timestamp_ntz, last_seen timestamp_ntz, dof date, "
    "adep_p string, ades_p string, registration string, model string, typecode string"
)


def latest_per_flight(messages: DataFrame) -> DataFrame:
    """The newest valid message per flight by (received_at, msg_id); deletes included."""
    cols = [c for c in _VERSION_SCHEMA_COLS if c not in FLIGHT_KEY]
    return (
        messages.where(F.col("op").isin(*VALID_OPS))
        .groupBy(*FLIGHT_KEY)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), _version()).alias("v"))
        .select(*FLIGHT_KEY, "v.*")
    )



class FlightState:
    """The current flight table, maintained from the feed by a streaming job.

    ``compact`` folds every committed batch into one snapshot (latest version per
    flight, deletes kept so an older message arriving later cannot revive a
    flight, and the net change rows); readers then read the snapshot and the
    batches after it, so the work per batch no longer grows with the feed's age.
    With ``compact_every`` this happens by itself after so many batches.  Without
    ``track_changes`` no change rows are kept, and a batch only appends its versions.
    """

    def __init__(self, spark: SparkSession, state_uri: str, compact_every: int | None = None, track_changes: bool = True):
        self.spark = spark
        self.compact_every = compact_every
        self.track_changes = track_changes
        self.root = state_uri.rstrip("/")
        self.log = BatchLog(spark, state_uri)

    def _snapshot(self) -> int | None:
        names = fs.list_names(self.spark, self.root)
        done = [int(n.split("_")[-1]) for n in names if n.startswith("_snapshot_")]
        return max(done) if done else None

    def _read(self, name: str, schema: str, before: int | None = None) -> DataFrame:
        snap = self._snapshot()
        if snap is not None and (before is None or snap < before):
            base = self.spark.read.parquet(f"{self.root}/snapshot/{name}/upto={snap}")
            return base.unionByName(self.log.read(name, schema, before=before, after=snap))
        return self.log.read(name, schema, before=before)

    def apply_batch(self, batch: DataFrame, batch_id: int, stream: str = "direct") -> None:
        """Apply one batch, once for each stream and batch number.

        Batch numbers start again with a new checkpoint, so the log numbers its batches
        itself.  A batch that was cut off before its commit gets the same number again.
        """
        source = f"{stream}_{batch_id}_"
        if self.log.has(source):
            self._compact_if_due()
            return
        snap = self._snapshot()
        batch_id = max([-1 if snap is None else snap, *self.log.committed()]) + 1
        latest = latest_per_flight(batch)
        if self.track_changes:
            self.log.write("changes", batch_id, self._changes_by(latest, batch_id))
        self.log.write("versions", batch_id, latest)
        self.log.commit(batch_id, source)
        self._compact_if_due()

    def _changes_by(self, latest: DataFrame, batch_id: int) -> DataFrame:
        """Signed rows for the flights that a batch changes: the version left and the one taken."""
        earlier = self._read("versions", _VERSION_SCHEMA, before=batch_id)
        before = latest_per_flight(earlier.join(latest.select(*FLIGHT_KEY), list(FLIGHT_KEY), "left_semi"))
        after = latest_per_flight(before.unionByName(latest))
        pair = after.alias("a").join(before.alias("b"), list(FLIGHT_KEY), "left")
        moved = F.col("b.msg_id").isNull() | (F.col("a.msg_id") != F.col("b.msg_id")) | (
            F.col("a.received_at") != F.col("b.received_at")
        )
        pair = pair.where(moved)
        retract = pair.where(F.col("b.op") == "upsert").select(
            F.lit(-1).alias("sign"), *[(F.col(c) if c in FLIGHT_KEY else F.col(f"b.{c}")).alias(c) for c in FLIGHT_FIELDS]
        )
        assert_ = pair.where(F.col("a.op") == "upsert").select(
            F.lit(1).alias("sign"), *[(F.col(c) if c in FLIGHT_KEY else F.col(f"a.{c}")).alias(c) for c in FLIGHT_FIELDS]
        )
        return retract.unionByName(assert_)

    def _open_batches(self) -> list[int]:
        """Committed batches that no snapshot holds yet."""
        snap = self._snapshot()
        return [b for b in self.log.committed() if snap is None or b > snap]

    def _compact_if_due(self) -> None:
        if self.compact_every and len(self._open_batches()) >= self.compact_every:
            self.compact()

    def run(self, feed_path: str, checkpoint: str, max_files_per_trigger: int | None = None) -> None:
        stream = feed_stream(self.spark, feed_path, max_files_per_trigger)

        def per_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply_batch(batch, batch_id, _stream_id(self.spark, checkpoint))

        _run(stream.writeStream.foreachBatch(per_batch), checkpoint)

    def versions(self) -> DataFrame:
        """The latest version of every flight seen, deletes included."""
        return latest_per_flight(self._read("versions", _VERSION_SCHEMA))

    def current_flights(self) -> DataFrame:
        return self.versions().where(F.col("op") == "upsert").select(*FLIGHT_FIELDS)

    def changes(self) -> DataFrame:
        return self._read("changes", _CHANGE_SCHEMA)

    def compact(self) -> int | None:
        """Fold all committed batches into a snapshot; returns the last batch id folded in."""
        batches = self._open_batches()
        if not batches:
            return self._snapshot()
        upto = max(batches)
        versions = latest_per_flight(self._read("versions", _VERSION_SCHEMA, before=upto + 1))
        versions.write.mode("overwrite").parquet(f"{self.root}/snapshot/versions/upto={upto}")
        current = self.spark.read.parquet(f"{self.root}/snapshot/versions/upto={upto}")
        if self.track_changes:
            net = current.where(F.col("op") == "upsert").select(F.lit(1).alias("sign"), *FLIGHT_FIELDS)
            net.write.mode("overwrite").parquet(f"{self.root}/snapshot/changes/upto={upto}")
        status = current.agg(
            F.lit(len(batches)).cast("long").alias("batches"),
            F.count_if(F.col("op") == "upsert").alias("flights"),
            F.count_if(F.col("op") == "delete").alias("tombstones"),
        )
        status.write.mode("overwrite").parquet(f"{self.root}/status/upto={upto}")
        fs.touch(self.spark, f"{self.root}/_snapshot_{upto}")
        return upto

    def snapshot_status(self) -> DataFrame:
        """compaction (1, 2, ...), batches, flights, tombstones: what each compaction folded in and kept."""
        done = sorted(int(n.split("_")[-1]) for n in fs.list_names(self.spark, self.root) if n.startswith("_snapshot_"))
        if not done:
            return self.spark.createDataFrame([], "compaction int, batches long, flights long, tombstones long")
        status = self.spark.read.parquet(f"{self.root}/status")
        number = F.array_position(F.lit(done).cast("array<long>"), F.col("upto").cast("long"))
        return status.where(number > 0).select(number.cast("int").alias("compaction"), "batches", "flights", "tombstones")


def monthly_snapshots(spark: SparkSession, feed_path: str, run_uri: str, compact_every: int = 6) -> DataFrame:
    """Merge the feed into a flight table month by month and return the status of its compactions.

    The stream lands the messages by month of receipt; each month is then one batch.
    """
    month = F.trunc(F.to_date("received_at"), "month").alias("received_month")
    landing = feed_stream(spark, feed_path).select("*", month).writeStream.format("parquet").partitionBy("received_month")
    _run(landing.option("path", f"{run_uri}/landed"), f"{run_uri}/checkpoint")
    landed = spark.read.parquet(f"{run_uri}/landed")
    state = FlightState(spark, f"{run_uri}/state", compact_every, track_changes=False)
    # One value per calendar month.
    months = sorted(row[0] for row in landed.select("received_month").distinct().collect())
    for i, value in enumerate(months):
        state.apply_batch(landed.where(F.col("received_month") == value), i, "months")
    state.compact()
    return state.snapshot_status()


def version_history(feed: DataFrame) -> DataFrame:
    """Every version of each flight: its number, when it was valid, and the flight's columns as sent.

    A version ends with the flight's next message, a delete included; ``valid_to`` is
    NULL while it is current.  One shuffle by flight serves both steps.
    """
    messages = feed.where(F.col("op").isin(*VALID_OPS)).repartition(*FLIGHT_KEY).dropDuplicates([*FLIGHT_KEY, "msg_id"])
    flight = Window.partitionBy(*FLIGHT_KEY).orderBy("received_at", "msg_id")
    upserts = F.count_if(F.col("op") == "upsert").over(flight.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ordered = messages.withColumns({"version": upserts.cast("int"), "valid_to": F.lead("received_at").over(flight)})
    rest = [c for c in FLIGHT_FIELDS if c not in FLIGHT_KEY]
    return ordered.where(F.col("op") == "upsert").select(*FLIGHT_KEY, "version", F.col("received_at").alias("valid_from"), "valid_to", *rest)


def _net(changes: DataFrame, *keys: Column) -> DataFrame:
    return (
        changes.groupBy(*keys)
        .agg(F.sum("sign").cast("long").alias("flights"))
        .where(F.col("flights") > 0)
    )


def departures_per_day(changes: DataFrame) -> DataFrame:
    """adep_p (NULL is a group), flight_date, flights over current flights."""
    return _net(changes, F.col("adep_p"), F.to_date("first_seen").alias("flight_date"))


def dashboard_counts(changes: DataFrame) -> DataFrame:
    """dim, key, flights over current flights: every key with flights, no top-k cut."""
    keyed = changes.select(
        "sign",
        F.month("dof").cast("string").alias("month"),
        "adep_p", "ades_p", "typecode", "registration",
    ).unpivot(["sign"], ["month", "adep_p", "ades_p", "typecode", "registration"], "dim", "key")
    return _net(keyed.where(F.col("key").isNotNull()), F.col("dim"), F.col("key"))


def hub_hourly_windows(changes: DataFrame, airport: str = "EDDF") -> DataFrame:
    """window_start, flights: current take-offs from ``airport`` per one-hour event-time window."""
    hub = changes.where(F.col("adep_p") == airport)
    return _net(hub, F.window("first_seen", "1 hour").start.alias("window_start"))


def correction_audit(feed: DataFrame) -> DataFrame:
    """Per flight: versions, first/last_received, deleted, and which fields the corrections changed."""
    valid = feed.where(F.col("op").isin(*VALID_OPS)).dropDuplicates(["msg_id"])
    upsert = F.col("op") == "upsert"

    def changed(c: str) -> Column:
        values = F.when(upsert, F.col(c))
        return F.coalesce(F.min(values) != F.max(values), F.lit(False)).alias(f"changed_{c if c != 'ades_p' else 'ades'}")

    return valid.groupBy(*FLIGHT_KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
        (F.max_by(F.col("op"), _version()) == "delete").alias("deleted"),
        changed("ades_p"),
        changed("flight_id"),
        changed("last_seen"),
    )


_CURRENT = """
WITH m AS (SELECT DISTINCT * FROM flight_feed WHERE op IN ('upsert', 'delete')),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY icao24, first_seen
        ORDER BY received_at DESC, msg_id DESC) AS r FROM m) WHERE r = 1),
cur AS (SELECT icao24, flight_id, first_seen, last_seen, dof, adep_p, ades_p, registration, model, typecode
        FROM l WHERE op = 'upsert')
"""

FEED_UPSERT_FLIGHTS_SQL = _CURRENT + "SELECT * FROM cur"

STREAM_DEPARTURES_PER_DAY_SQL = _CURRENT + """
SELECT adep_p, CAST(first_seen AS DATE) AS flight_date, count(*) AS flights FROM cur GROUP BY 1, 2
"""

STREAM_DASHBOARD_COUNTS_SQL = _CURRENT + """
SELECT 'month' AS dim, CAST(month(dof) AS VARCHAR) AS key, count(*) AS flights FROM cur WHERE dof IS NOT NULL GROUP BY 2
UNION ALL SELECT 'adep_p', adep_p, count(*) FROM cur WHERE adep_p IS NOT NULL GROUP BY 2
UNION ALL SELECT 'ades_p', ades_p, count(*) FROM cur WHERE ades_p IS NOT NULL GROUP BY 2
UNION ALL SELECT 'typecode', typecode, count(*) FROM cur WHERE typecode IS NOT NULL GROUP BY 2
UNION ALL SELECT 'registration', registration, count(*) FROM cur WHERE registration IS NOT NULL GROUP BY 2
"""

STREAM_HUB_HOURLY_WINDOWS_SQL = _CURRENT + """
SELECT date_trunc('hour', first_seen) AS window_start, count(*) AS flights FROM cur WHERE adep_p = 'EDDF' GROUP BY 1
"""

STREAM_DEDUP_MESSAGES_SQL = "SELECT DISTINCT * FROM flight_feed"

STREAM_UNKNOWN_ID_ALERTS_SQL = """
SELECT DISTINCT msg_id, received_at, icao24, first_seen, adep_p, ades_p FROM flight_feed
WHERE op = 'upsert' AND flight_id = 'UNKNOWN'
"""

STREAM_LATE_MESSAGE_REPORT_SQL = """
SELECT CAST(received_at AS DATE) AS received_date, count(*) AS messages,
       count(*) FILTER (WHERE received_at > last_seen + INTERVAL 24 HOUR) AS late,
       count(*) FILTER (WHERE received_at > last_seen + INTERVAL 24 HOUR) / count(*) * 100 AS late_pct
FROM (SELECT DISTINCT * FROM flight_feed) WHERE op = 'upsert' AND last_seen IS NOT NULL GROUP BY 1
"""

FEED_VALIDATE_QUARANTINE_SQL = """
SELECT msg_id, received_at, op, icao24, first_seen,
  CASE WHEN op IS NULL OR op NOT IN ('upsert', 'delete') THEN 'bad_op'
       WHEN icao24 IS NULL OR NOT regexp_full_match(icao24, '[0-9a-f]{6}') THEN 'bad_icao24'
       WHEN op = 'upsert' AND last_seen < first_seen THEN 'ends_before_start'
       WHEN op = 'upsert' AND dof IS NULL THEN 'no_departure_date' END AS reason
FROM flight_feed
"""

FEED_CORRECTION_AUDIT_SQL = """
WITH m AS (SELECT DISTINCT * FROM flight_feed WHERE op IN ('upsert', 'delete'))
SELECT icao24, first_seen, count(*) AS versions, min(received_at) AS first_received, max(received_at) AS last_received,
       arg_max(op, (received_at, msg_id)) = 'delete' AS deleted,
       count(DISTINCT CASE WHEN op = 'upsert' THEN ades_p END) > 1 AS changed_ades,
       count(DISTINCT CASE WHEN op = 'upsert' THEN flight_id END) > 1 AS changed_flight_id,
       count(DISTINCT CASE WHEN op = 'upsert' THEN last_seen END) > 1 AS changed_last_seen
FROM m GROUP BY 1, 2
"""

VERSION_HISTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM flight_feed WHERE op IN ('upsert', 'delete')),
o AS (SELECT *, lead(received_at) OVER w AS valid_to, count(*) FILTER (WHERE op = 'upsert') OVER w AS version
      FROM m WINDOW w AS (PARTITION BY icao24, first_seen ORDER BY received_at, msg_id))
SELECT icao24, first_seen, CAST(version AS INT) AS version, received_at AS valid_from, valid_to, flight_id, last_seen, dof,
       adep_p, ades_p, registration, model, typecode
FROM o WHERE op = 'upsert'
"""

MONTHLY_SNAPSHOTS_SQL = """
WITH m AS (SELECT *, dense_rank() OVER (ORDER BY date_trunc('month', received_at)) AS batch FROM flight_feed),
c AS (SELECT CAST(ceil(batch / 6.0) AS INT) AS compaction, count(DISTINCT batch) AS batches, max(batch) AS upto FROM m GROUP BY 1),
v AS (SELECT c.compaction, m.icao24, m.first_seen, arg_max(m.op, (m.received_at, m.msg_id)) AS op
      FROM c JOIN m ON m.batch <= c.upto AND m.op IN ('upsert', 'delete') GROUP BY 1, 2, 3)
SELECT compaction, any_value(batches) AS batches, count(*) FILTER (WHERE op = 'upsert') AS flights,
       count(*) FILTER (WHERE op = 'delete') AS tombstones
FROM c LEFT JOIN v USING (compaction) GROUP BY 1
"""
