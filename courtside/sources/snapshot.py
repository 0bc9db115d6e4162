"""Persisting a league as a snapshot folder with a completion marker.

Each table goes to ``<target>/<table>.parquet`` (the layout the loader reads) with its declared schema,
and an empty ``_LEAGUE_COMPLETE`` file is written last.  A target that already
holds the marker is left untouched and reported as skipped, so a re-run after
a crash or a replayed micro-batch writes nothing twice.  The input folder is
never written to.
"""

from __future__ import annotations

from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from courtside.schema import LEAGUE_TABLES, SCHEMAS

MARKER = "_LEAGUE_COMPLETE"

REPORT = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_written", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_complete(spark: SparkSession, target: str) -> bool:
    return path_exists(spark, f"{target.rstrip('/')}/{MARKER}")


def mark_complete(spark: SparkSession, target: str) -> None:
    fs, p = _fs(spark, f"{target.rstrip('/')}/{MARKER}")
    fs.create(p, False).close()


# Tables of one snapshot are written as concurrent Spark jobs.
WRITERS = 4


def write_tables(
    tables: Mapping[str, DataFrame],
    target: str,
    names: tuple[str, ...] | None = None,
    partition_by: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write the tables under ``target`` then the marker; skip a finished target.

    The tables are independent jobs, so they are submitted from a few threads
    and share the cluster; the marker is written only after all succeed."""
    spark = next(iter(tables.values())).sparkSession
    names = tuple(tables) if names is None else names
    target = target.rstrip("/")
    if is_complete(spark, target):
        return spark.createDataFrame([(n, 0, "skipped") for n in names], REPORT)

    def write(n: str) -> tuple[str, int, str]:
        df = tables[n]
        if n in SCHEMAS:
            df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in SCHEMAS[n].fields])
        path = f"{target}/{n}.parquet"
        writer = df.write.mode("errorifexists")
        if partition_by and n in partition_by:
            writer = writer.partitionBy(partition_by[n])
        writer.parquet(path)
        # The count is answered from the written files' footers.
        return n, spark.read.parquet(path).count(), "written"

    with ThreadPoolExecutor(max_workers=WRITERS) as pool:
        rows = list(pool.map(write, names))
    mark_complete(spark, target)
    return spark.createDataFrame(rows, REPORT)


def write_league_snapshot(league: Mapping[str, DataFrame], target: str) -> DataFrame:
    """The eleven league tables as a new snapshot: one row per table with rows
    written (0 when skipped) and status ``written`` or ``skipped``."""
    return write_tables(league, target, LEAGUE_TABLES)
