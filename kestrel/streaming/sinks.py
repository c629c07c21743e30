"""Streaming sinks with exactly-once results.

``foreachBatch`` may run a batch again after a failure, so every writer here
keys its output by batch id: a replayed batch that was already committed is
skipped, and only a failed attempt's own uncommitted folder is ever replaced.
Nothing is written over a folder that a reader of the current state depends on.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH = "batch_id"


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to drain its input, surfacing failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
             partition_by: Sequence[str] = (), trigger: dict | None = None) -> StreamingQuery:
    """Append through the file sink.  Its commit log and the checkpoint make the
    output exactly-once across restarts; readers see only committed files."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def write_batch(batch: DataFrame, folder: str, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to its own folder, exactly once.

    A batch that was already committed (a replay after a restart) is skipped.
    A folder left without its commit marker by a failed attempt of the same
    batch is replaced; no other folder is touched.
    """
    if _committed(batch.sparkSession, folder):
        return
    writer = batch.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(folder)


def changelog_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each batch's rows under ``batch_id=<id>``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, os.path.join(path, f"{BATCH}={batch_id}"))
    return write


def to_changelog(stream: DataFrame, path: str, checkpoint: str, mode: str = "update",
                 trigger: dict | None = None) -> StreamingQuery:
    """Store every batch's updated rows; :func:`latest` turns them into the table."""
    return (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(changelog_writer(path))
            .trigger(**(trigger or {"availableNow": True})).start())


SNAPSHOTS = "_snapshots"


def _newest_snapshot(spark: SparkSession, path: str) -> tuple[str | None, int]:
    """The newest complete snapshot folder of a changelog and the last batch it covers."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(os.path.join(path, SNAPSHOTS))
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return None, -1
    best, upto = None, -1
    for status in fs.listStatus(folder):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto="):
            n = int(name.split("=", 1)[1])
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            if done and n > upto:
                best, upto = status.getPath().toString(), n
    return best, upto


def _batches(spark: SparkSession, path: str, after: int) -> list[int]:
    """Ids of the committed batches of a changelog after batch ``after``, in order.

    Only the names of older batch folders are listed, never their files.
    """
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder) if status.isDirectory()]
    ids = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH}="))
    return [i for i in ids if i > after and _committed(spark, os.path.join(path, f"{BATCH}={i}"))]


def _log_since_snapshot(spark: SparkSession, path: str, schema: str | None) -> tuple[DataFrame | None, str | None, int]:
    """The batches after the newest snapshot (None if there are none), the snapshot and its last batch."""
    snapshot, upto = _newest_snapshot(spark, path)
    folders = [os.path.join(path, f"{BATCH}={i}") for i in _batches(spark, path, upto)]
    if not folders and snapshot is not None:
        return None, snapshot, upto
    reader = spark.read.schema(f"{schema}, {BATCH} BIGINT") if schema else spark.read
    return reader.option("basePath", path).parquet(*folders or [path]), snapshot, upto


def _with_snapshot(spark: SparkSession, log: DataFrame | None, snapshot: str | None) -> DataFrame:
    """The rows of a snapshot and those of the batches after it."""
    parts = ([log] if log is not None else []) + ([spark.read.parquet(snapshot)] if snapshot is not None else [])
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def latest(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current table of a changelog: for each key, the row of its last batch.

    The pick is ``max(struct(batch_id, ...))`` per key, a partial aggregate, so a
    hot key does not overload one task.  Only batches after the newest snapshot
    (see :func:`compact`) are read, so reads stay bounded on a long-running stream.
    """
    log, snapshot, upto = _log_since_snapshot(spark, path, schema)
    if snapshot is not None:
        table = spark.read.parquet(snapshot).withColumn(BATCH, F.lit(upto).cast("bigint"))
        log = table if log is None else log.unionByName(table)
    values = [c for c in log.columns if c not in keys and c != BATCH]
    best = log.groupBy(*keys).agg(F.max(F.struct(BATCH, *values)).alias("_b"))
    return best.select(*keys, *[F.col(f"_b.{c}").alias(c) for c in values])


def added_up(spark: SparkSession, path: str, keys: Sequence[str], count: str | Sequence[str] = "n") -> DataFrame:
    """Totals of a changelog whose batches hold the counts of their own rows only.

    ``count`` names the column, or the columns, that are added up.

    Such a stream needs neither state nor a watermark: rows count however late they
    arrive, and a replayed batch replaces nothing but itself.  The totals of the newest
    snapshot (see :func:`compact_counts`) stand for all batches that it covers.
    """
    log, snapshot, _ = _log_since_snapshot(spark, path, None)
    counts = _with_snapshot(spark, log.drop(BATCH) if log is not None else None, snapshot)
    names = [count] if isinstance(count, str) else count
    return counts.groupBy(*keys).agg(*[F.sum(c).cast("bigint").alias(c) for c in names])


def compact_counts(spark: SparkSession, path: str, keys: Sequence[str], count: str | Sequence[str] = "n",
                   least_batches: int = 1) -> int:
    """Write the totals so far as a snapshot if ``least_batches`` came since the last one.

    Later totals add up the snapshot and the batches after it, so a stream that runs for
    years reads no more than that.  Only committed batches are covered, and nothing is
    deleted or overwritten.  Returns the last batch that a snapshot covers, -1 for none.
    """
    _, upto = _newest_snapshot(spark, path)
    new = _batches(spark, path, upto)
    if len(new) < max(least_batches, 1):
        return upto
    added_up(spark, path, keys, count).write.mode("errorifexists").parquet(os.path.join(path, SNAPSHOTS, f"upto={new[-1]}"))
    return new[-1]


def to_counts(stream: DataFrame, count: Callable[[DataFrame], DataFrame], path: str,
              checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Store ``count(batch)`` for every micro-batch; :func:`added_up` gives the totals."""
    store = changelog_writer(path)
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, batch_id: store(count(batch), batch_id))
            .trigger(**(trigger or {"availableNow": True})).start())


def write_first_deliveries(batch: DataFrame, batch_id: int, path: str, keys: Sequence[str]) -> DataFrame:
    """Store the messages of a micro-batch that no earlier batch brought, and return them read back.

    Messages with equal ``keys`` are copies, however far apart they arrive.  ``keys`` are never
    null, and the last one grows with time, like an offset: of the earlier messages only the
    keys within the batch's own range are read, so Parquet skips most of the history.
    """
    spark, folder = batch.sparkSession, os.path.join(path, f"{BATCH}={batch_id}")
    if not _committed(spark, folder):
        new = batch.dropDuplicates(list(keys))
        earlier = [os.path.join(path, f"{BATCH}={i}") for i in _batches(spark, path, -1) if i < batch_id]
        low, high = batch.agg(F.min(keys[-1]), F.max(keys[-1])).first() if earlier else (None, None)
        if low is not None:
            known = spark.read.schema(batch.schema).parquet(*earlier).where(F.col(keys[-1]).between(low, high))
            new = new.join(known.select(*keys), list(keys), "left_anti")
        write_batch(new.select(*batch.columns), folder)
    return spark.read.schema(batch.schema).parquet(folder)


def _last_covered(spark: SparkSession, path: str) -> int | None:
    upto = _newest_snapshot(spark, path)[1]
    return None if upto < 0 else upto


def compact(spark: SparkSession, path: str, keys: Sequence[str], schema: str | None = None) -> int | None:
    """Write the current table of a changelog as a snapshot covering every batch
    so far; later reads start from it.  Nothing is deleted or overwritten.
    Returns the last batch covered."""
    new = _batches(spark, path, _newest_snapshot(spark, path)[1])
    if not new:
        return _last_covered(spark, path)
    upto = new[-1]
    table = latest(spark, path, keys, schema)
    table.write.mode("errorifexists").parquet(os.path.join(path, SNAPSHOTS, f"upto={upto}"))
    return upto


def upsert_writer(path: str, key: str, order_by: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` upsert by ``key``: each batch keeps only its best record
    per key (greatest ``order_by``) and stores it under its batch id; the table
    is the best record per key over all batches (:func:`upsert_table`)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        best = batch.groupBy(key).agg(F.max(F.struct(*order_by, *[
            c for c in batch.columns if c != key and c not in order_by])).alias("_b"))
        write_batch(best.select(key, "_b.*"), os.path.join(path, f"{BATCH}={batch_id}"))
    return write


def _best_per_key(log: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    rest = [c for c in columns if c != key and c not in order_by]
    best = log.groupBy(key).agg(F.max(F.struct(*order_by, *rest)).alias("_b"))
    return best.select(key, *[F.col(f"_b.{c}").alias(c) for c in list(order_by) + rest])


def upsert_table(spark: SparkSession, path: str, key: str, order_by: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """The keyed table behind :func:`upsert_writer`: the latest record per key,
    read from the newest snapshot (see :func:`compact_upserts`) and the batches
    after it."""
    log, snapshot, _ = _log_since_snapshot(spark, path, None)
    log = _with_snapshot(spark, log.drop(BATCH) if log is not None else None, snapshot)
    return _best_per_key(log, key, order_by, columns).select(*columns)


def compact_upserts(spark: SparkSession, path: str, key: str, order_by: Sequence[str],
                    columns: Sequence[str]) -> int | None:
    """Snapshot the keyed table with its ordering columns, so later reads and
    upserts start from it.  Nothing is deleted or overwritten."""
    new = _batches(spark, path, _newest_snapshot(spark, path)[1])
    if not new:
        return _last_covered(spark, path)
    upto = new[-1]
    log, snapshot, _ = _log_since_snapshot(spark, path, None)
    log = _with_snapshot(spark, log.drop(BATCH), snapshot)
    full = list(dict.fromkeys([key, *order_by, *columns]))
    (_best_per_key(log, key, order_by, full).write.mode("errorifexists")
     .parquet(os.path.join(path, SNAPSHOTS, f"upto={upto}")))
    return upto


def console_writer(num_rows: int | None = 20, shown: str | None = None) -> Callable[[DataFrame, int], None]:
    """Print each non-empty batch for a person to watch; optionally keep what was shown.

    With ``num_rows`` the first rows of each batch are printed, like Spark's
    console sink.  With ``None`` every row is printed, streamed to the driver
    one partition at a time so a large batch never has to fit there at once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        print(f"-------- batch {batch_id} --------")
        if num_rows is None:
            print(" | ".join(batch.columns))
            for row in batch.toLocalIterator():
                print(" | ".join("null" if v is None else str(v) for v in row))
        else:
            batch.show(num_rows, truncate=False)
        if shown:
            write_batch(batch, os.path.join(shown, f"{BATCH}={batch_id}"))
    return write


def executor_console(batch: DataFrame, batch_id: int) -> None:
    """Print every row of a batch on the executor that holds it; none passes the driver."""
    def show(rows) -> None:
        for row in rows:
            print(f"batch {batch_id}:", " | ".join("null" if v is None else str(v) for v in row))

    batch.foreachPartition(show)


def fan_out(*sinks: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """One ``foreachBatch`` function calling each sink in order on a batch that is
    persisted once, so the source is read once for all sinks."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()
    return write


def stream_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "text",
                    partition_by: Sequence[str] = (), trigger: dict | None = None) -> StreamingQuery:
    """Store a stream as files, appending each batch exactly once (see :func:`to_files`)."""
    return to_files(stream, path, checkpoint, fmt, partition_by, trigger)


def stream_upsert(records: DataFrame, key: str, order_by: Sequence[str], target: str,
                  checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Upsert parsed records by ``key`` into the table at ``target`` (created on
    the first batch); read it with :func:`upsert_table`."""
    return (records.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(upsert_writer(target, key, order_by))
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_relay(messages: DataFrame, brokers: str, topic: str, prefix: str, checkpoint: str,
                 col: str = "value", trigger: dict | None = None) -> StreamingQuery:
    """Forward each message to ``topic`` with ``prefix`` added, through the Kafka
    sink, which keeps one producer per executor for all batches."""
    out = messages.select(F.concat(F.lit(prefix), F.col(col)).alias("value"))
    return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", brokers)
            .option("topic", topic).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def stream_fan_out(stream: DataFrame, sinks: Sequence[Callable[[DataFrame, int], None]],
                   checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Send every batch to each sink in order from one persisted read (see :func:`fan_out`)."""
    return (stream.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(fan_out(*sinks)).trigger(**(trigger or {"availableNow": True})).start())
