"""Reading league tables straight from the league's relational database.

Each table is read in parallel ranges of its integer primary key, so the
database serves many small range scans instead of one full-table cursor.
The result is cast to the declared schema, like the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.schema import LEAGUE_TABLES, SCHEMAS
from courtside.sources.league import League

# Columns the database keeps in separate tables and the snapshot nests or
# codes differently are not read here; the flat columns of each table are.
FLAT_TABLES = tuple(t for t in LEAGUE_TABLES if t not in ("users", "venues"))


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partitions: int = 64,
) -> DataFrame:
    """One table read in ``partitions`` ranges of ``id``; the bounds come from
    a single MIN/MAX query pushed to the database."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) b", properties=properties).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds else (None, None)
    if lo is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        df = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=int(lo),
            upperBound=int(hi) + 1,
            numPartitions=max(1, partitions),
            properties=properties,
        )
    declared = SCHEMAS[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields if f.name in df.columns])


def load_league_jdbc(
    spark: SparkSession, url: str, properties: dict[str, str], partitions: int = 64, names: tuple[str, ...] = FLAT_TABLES
) -> League:
    """The flat league tables from the database (users and venues carry a
    nested address in the snapshot and are read from Parquet)."""
    return League({n: read_table_jdbc(spark, url, n, properties, partitions) for n in names})
