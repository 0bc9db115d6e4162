"""Keeping league tables current from the request log read as a stream.

The log is read with Structured Streaming's file source.  Repeated
deliveries are dropped by a streaming ``dropDuplicates`` on request_id,
whose state lives in the query's checkpoint and so survives restarts.  Each
micro-batch is handed to ``foreachBatch``, which applies the same batch
operator as the offline jobs to the latest completed snapshot and writes the
changed tables and the outcomes to a new folder with a completion marker.

A micro-batch that already has a completed folder (a replay after a restart)
is skipped.  An attempt that died half-way leaves a folder without the
marker; the retry writes to a fresh folder, and readers only ever see
completed ones.

Every batch rewrites the tables it maintains, so by default a batch takes all
files that wait: the cost then follows the size of the log, not its number of
files, and requests that arrived in several files are applied in request order.
Smaller batches apply their files one after the other, as they come.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.commands import materialize
from courtside.operators.ingest import route_filter
from courtside.schema import SCHEMAS
from courtside.sources.league import League
from courtside.sources.snapshot import MARKER, write_tables

Apply = Callable[[League, DataFrame], tuple[League, DataFrame]]


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _is_file(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isFile())


def completed_batches(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """batch id -> folder of its completed attempt."""
    root = f"{state_dir.rstrip('/')}/batches"
    done: dict[int, str] = {}
    for name in sorted(_list_dirs(spark, root)):
        batch = int(name.split("-", 1)[0])
        folder = f"{root}/{name}"
        if batch not in done and _exists(spark, f"{folder}/{MARKER}"):
            done[batch] = folder
    return done


def current_league(spark: SparkSession, base: League, state_dir: str, tables: tuple[str, ...]) -> League:
    """The base snapshot with the stream-maintained tables from the latest completed batch."""
    done = completed_batches(spark, state_dir)
    if not done:
        return base
    folder = done[max(done)]
    return base.replace(**{t: spark.read.schema(SCHEMAS[t]).parquet(f"{folder}/{t}.parquet") for t in tables})


def start_command_stream(
    spark: SparkSession,
    source: str,
    base: League,
    state_dir: str,
    apply: Apply,
    routes: list[str],
    tables: tuple[str, ...],
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over ``source``, one Parquet file or a folder of them;
    ``apply`` maps (league, micro-batch
    of requests) to (new league, outcome rows).  A micro-batch takes all waiting
    files, or ``files_per_trigger`` of them."""
    state_dir = state_dir.rstrip("/")
    reader = spark.readStream.schema(SCHEMAS["requests"])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if _is_file(spark, source):
        # A stream watches folders; this one holds other tables too.
        source, _, name = source.rpartition("/")
        reader = reader.option("pathGlobFilter", name)
    stream = (
        reader.parquet(source)
        .where(route_filter(routes))
        .dropDuplicates(["request_id"])
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        if batch_id in completed_batches(spark, state_dir):
            return
        league = current_league(spark, base, state_dir, tables)
        # Saved once: every use of a micro-batch would read and deduplicate its files again.
        new_league, outcomes = apply(league, materialize(batch))
        out = {t: new_league[t] for t in tables}
        out["outcomes"] = outcomes
        write_tables(out, f"{state_dir}/batches/{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_outcomes(spark: SparkSession, state_dir: str, schema) -> DataFrame:
    """Outcome rows of every completed micro-batch."""
    folders = [f"{f}/outcomes.parquet" for _, f in sorted(completed_batches(spark, state_dir).items())]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
