"""Result and reject export as JSON lines, nulls kept as explicit JSON nulls."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_json(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines to a new folder; null fields are written as
    ``null`` rather than dropped, so every record carries every column."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
