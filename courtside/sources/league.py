"""Reading a league snapshot and the request log with their declared schemas."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.schema import LEAGUE_TABLES, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


@dataclass(frozen=True)
class League(Mapping[str, DataFrame]):
    """An immutable set of league tables; changes give a new ``League``."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self.tables)

    def __len__(self) -> int:
        return len(self.tables)

    def replace(self, **changes: DataFrame) -> League:
        merged = dict(self.tables)
        merged.update(changes)
        return League(merged)

    @property
    def spark(self) -> SparkSession:
        return next(iter(self.tables.values())).sparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _type_text(dt: T.DataType) -> str:
    # simpleString names every nested field and type but ignores nullability.
    return dt.simpleString()


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    """Fail naming the table when a declared column is absent or typed differently."""
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _type_text(have[f.name]) != _type_text(f.dataType):
            problems.append(f"column {f.name} is {_type_text(have[f.name])}, declared {_type_text(f.dataType)}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table with its declared schema; extra stored columns are ignored."""
    path = table_path(root, name)
    declared = SCHEMAS[name]
    # Only the Parquet footers are read here, not the data.
    check_schema(name, spark.read.parquet(path).schema, declared)
    return spark.read.schema(declared).parquet(path)


def load_league(spark: SparkSession, root: str, names: tuple[str, ...] = LEAGUE_TABLES) -> League:
    return League({n: read_table(spark, root, n) for n in names})


def load_requests(spark: SparkSession, root: str) -> DataFrame:
    """The raw request log, repeated deliveries included."""
    return read_table(spark, root, "requests")


def register_views(league: Mapping[str, DataFrame]) -> None:
    for name, df in league.items():
        df.createOrReplaceTempView(name)


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its row count, repeated rows included."""
    parts = [df.groupBy().count().select(F.lit(name).alias("table_name"), F.col("count").alias("row_count")) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def load_league_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Read the eleven league tables and the request log, register them by name
    for later SQL, and report their row counts."""
    tables = dict(load_league(spark, root))
    tables["requests"] = load_requests(spark, root)
    register_views(tables)
    return row_counts(tables)
