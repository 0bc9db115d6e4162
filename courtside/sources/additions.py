"""Rows that insert jobs saved on their own, read back into the league they came from.

A job that only adds rows to a table writes just those rows, as
``<table>_added.parquet`` in a marked folder.  Merging takes each added row whose id
the table lacks, so the same folder can be merged any number of times.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schema import LEAGUE_TABLES, SCHEMAS
from courtside.sources.league import League, row_counts, table_path
from courtside.sources.snapshot import is_complete, path_exists


class UnfinishedJob(ValueError):
    """A folder of added rows lacks its completion marker."""


def read_added(spark: SparkSession, folders: Iterable[str]) -> dict[str, DataFrame]:
    """The added rows in ``folders`` by table; an unfinished folder is an error."""
    found: dict[str, list[DataFrame]] = {}
    for folder in folders:
        if not is_complete(spark, folder):
            raise UnfinishedJob(f"{folder} is not complete")
        for table in LEAGUE_TABLES:
            path = table_path(folder, f"{table}_added")
            if path_exists(spark, path):
                found.setdefault(table, []).append(spark.read.schema(SCHEMAS[table]).parquet(path))
    return {table: reduce(DataFrame.unionByName, parts) for table, parts in found.items()}


def new_rows(league: Mapping[str, DataFrame], added: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table the added rows whose id it lacks, each id once."""
    return {t: rows.dropDuplicates(["id"]).join(league[t].select("id"), "id", "left_anti").select(*SCHEMAS[t].names) for t, rows in added.items()}


def merge_added(league: League, added: Mapping[str, DataFrame]) -> League:
    """The league with the added rows; stored rows stay as they are."""
    return league.replace(**{t: league[t].unionByName(rows) for t, rows in new_rows(league, added).items()})


def merge_report(before: League, added: Mapping[str, DataFrame], after: League) -> DataFrame:
    """Per table: table_name, rows_before, rows_added and rows_after."""
    counts = row_counts(before).withColumnRenamed("row_count", "rows_before")
    fresh = row_counts(new_rows(before, added)).withColumnRenamed("row_count", "rows_added")
    total = row_counts(after).withColumnRenamed("row_count", "rows_after")
    return counts.join(fresh, "table_name", "left").join(total, "table_name").select(
        "table_name", "rows_before", F.coalesce("rows_added", F.lit(0)).cast("bigint").alias("rows_added"), "rows_after"
    )
