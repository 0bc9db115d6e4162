"""Who a referee is: the users row that carries a referee id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import text_or_empty

CONTACT = ("name", "surname", "email", "phone")
ADDRESS_FIELDS = ("postcode", "city", "street", "street_number", "flat_number")


PERSON_COLUMNS = ("name", "surname", "email", "phone", "address", "deleted_at", "role")


def referee_people(users: DataFrame, *columns: str) -> DataFrame:
    """One row per non-null referee id: the user with the lowest id holding it,
    with ``user_id`` and the requested user columns (all by default).

    Referee ids are meant to be unique; the aggregate keeps lookups one-to-one
    even when they are not, and runs as a partial plus final aggregate.  Only
    the requested columns enter the aggregate, because the optimizer cannot
    prune fields packed into its struct."""
    wanted = columns or PERSON_COLUMNS
    row = F.struct(F.col("id").alias("user_id"), *wanted)
    return (
        users.where(F.col("referee_id").isNotNull())
        .groupBy("referee_id")
        .agg(F.min_by(row, F.col("id")).alias("u"))
        .select("referee_id", "u.*")
    )


def contact_columns(prefix_address: str = "address") -> list:
    """Contact and address columns with every null shown as ''."""
    cols = [text_or_empty(c).alias(c) for c in CONTACT]
    cols += [text_or_empty(F.col(f"{prefix_address}.{c}")).alias(c) for c in ADDRESS_FIELDS]
    return cols
