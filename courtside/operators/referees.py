"""Referee reports: directory, profiles with licences, licence listings,
availability search, licensed referees and review summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions.columns import coalesce_array, day, license_name, ts
from courtside.operators.people import contact_columns, referee_people
from courtside.schema import DEFAULT_AS_OF
from courtside.sources.league import League

LICENSE_ITEM = T.StructType(
    [
        T.StructField("license_number", T.StringType()),
        T.StructField("license_name", T.StringType()),
        T.StructField("issued_at", T.DateType()),
        T.StructField("expire_at", T.DateType()),
    ]
)
REVIEW_ITEM = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("match_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("created_by", T.LongType()),
    ]
)


def referee_directory(league: League) -> DataFrame:
    """Every user holding a referee id, soft-deleted ones too; nulls shown as ''."""
    return league["users"].where(F.col("referee_id").isNotNull()).select("referee_id", *contact_columns())


def referee_profiles(league: League) -> DataFrame:
    """Active referees with contact data and all their licences, by licence number."""
    active = league["users"].where(F.col("referee_id").isNotNull() & F.col("deleted_at").isNull())
    lic = (
        league["licenses"]
        .where(F.col("license_name_id").between(1, 5))
        .join(active.select("referee_id").distinct(), "referee_id", "left_semi")
        .groupBy("referee_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        "license_number",
                        license_name("license_name_id").alias("license_name"),
                        "issued_at",
                        "expire_at",
                    )
                )
            ).alias("licenses")
        )
    )
    return active.select("referee_id", *contact_columns()).join(lic, "referee_id", "left").select(
        "referee_id",
        "name",
        "surname",
        "email",
        "phone",
        "postcode",
        "city",
        "street",
        "street_number",
        "flat_number",
        coalesce_array("licenses", LICENSE_ITEM).alias("licenses"),
    )


def referee_licenses(league: League, kind: str | None = None) -> DataFrame:
    """Flat referee-licence rows with contact data, optionally for one licence kind."""
    lic = league["licenses"].select(
        F.col("id").alias("license_id"),
        "referee_id",
        "license_number",
        license_name("license_name_id").alias("license_name"),
        "issued_at",
        "expire_at",
    )
    if kind is not None:
        lic = lic.where(F.col("license_name") == kind)
    people = referee_people(league["users"], "name", "surname", "email", "phone").select(
        "referee_id", "name", "surname", "email", "phone"
    )
    return lic.join(people, "referee_id").select(
        "license_id",
        "referee_id",
        "name",
        "surname",
        "email",
        "phone",
        "license_number",
        "license_name",
        "issued_at",
        "expire_at",
    )


def licensed_referees(league: League, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Referees with a licence not yet expired on the date of ``as_of``."""
    return (
        league["licenses"]
        .where(F.col("expire_at") >= F.to_date(ts(as_of)))
        .groupBy("referee_id")
        .agg(F.max("expire_at").alias("latest_expiry"))
    )


def available_referees(league: League, start_date: str = "2026-06-15", end_date: str = "2026-06-28") -> DataFrame:
    """Per offered date in the range, active referees with no accepted match starting that day.

    The busy set and the offers are joined on (referee_id, date); pending
    assignments do not block and licences are not checked."""
    offers = (
        league["availability"]
        .where(F.col("available_date").between(day(start_date), day(end_date)))
        .select("referee_id", "available_date")
        .distinct()
    )
    busy = (
        league["match_assignments"]
        .where(F.col("assignment_status") == "accepted")
        .join(league["matches"].select(F.col("id").alias("match_id"), "match_start"), "match_id")
        .select("referee_id", F.to_date("match_start").alias("available_date"))
        .where(F.col("available_date").between(day(start_date), day(end_date)))
    )
    active = referee_people(league["users"], "name", "surname", "email", "phone", "deleted_at").where(
        F.col("deleted_at").isNull()
    ).select(
        "referee_id",
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("surname", F.lit("")).alias("surname"),
        F.coalesce("email", F.lit("")).alias("email"),
        F.coalesce("phone", F.lit("")).alias("phone"),
    )
    return (
        offers.join(busy, ["referee_id", "available_date"], "left_anti")
        .join(active, "referee_id")
        .select("available_date", "referee_id", "name", "surname", "email", "phone")
    )


def _review_stats(league: League) -> DataFrame:
    return league["reviews"].groupBy("referee_id").agg(
        F.sum(F.col("rating").cast("decimal(20,0)")).alias("rating_sum"),
        F.count(F.lit(1)).alias("review_count"),
    )


def _mean(rating_sum: str, count: str) -> F.Column:
    # Exact decimal mean, rounded half-up to four places.
    return F.coalesce(
        F.round(F.col(rating_sum) / F.col(count), 4).cast("decimal(10,4)"), F.lit(0).cast("decimal(10,4)")
    )


def referee_reviews(league: League) -> DataFrame:
    """Per referee: mean rating (0 when none), count, and every review newest first."""
    refs = league["users"].where(F.col("referee_id").isNotNull()).select("referee_id").distinct()
    stats = _review_stats(league)
    # Sorting by the negated keys gives created_at, then review id, both descending.
    lists = (
        league["reviews"]
        .groupBy("referee_id")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct(
                        F.col("created_at").alias("k1"),
                        F.col("id").alias("k2"),
                        F.struct(
                            F.col("id").alias("review_id"), "match_id", "rating", "created_at", "created_by"
                        ).alias("r"),
                    )
                ),
                asc=False,
            ).alias("items")
        )
        .select("referee_id", F.transform("items", lambda x: x["r"]).alias("reviews"))
    )
    return (
        refs.join(stats, "referee_id", "left")
        .join(lists, "referee_id", "left")
        .select(
            "referee_id",
            _mean("rating_sum", "review_count").alias("average"),
            F.coalesce("review_count", F.lit(0)).cast("bigint").alias("review_count"),
            coalesce_array("reviews", REVIEW_ITEM).alias("reviews"),
        )
    )


def referee_reviews_flat(league: League) -> DataFrame:
    """The same reviews as one row each, for referees with long histories."""
    return league["reviews"].select(
        "referee_id", F.col("id").alias("review_id"), "match_id", "rating", "created_at", "created_by"
    )


# Reference SQL, run by the tests in DuckDB (default parameters).

_PEOPLE_SQL = """people AS (
    SELECT referee_id, arg_min(id, id) AS user_id, arg_min(name, id) AS name,
           arg_min(surname, id) AS surname, arg_min(email, id) AS email, arg_min(phone, id) AS phone,
           arg_min(deleted_at, id) AS deleted_at
    FROM users WHERE referee_id IS NOT NULL GROUP BY referee_id)"""
_KIND_SQL = ("CASE l.license_name_id WHEN 1 THEN 'fiba' WHEN 2 THEN 'plk' WHEN 3 THEN 'centralna' "
             "WHEN 4 THEN 'okregowa' WHEN 5 THEN 'stazysta' END")
_CONTACT_SQL = """COALESCE(u.name, '') AS name, COALESCE(u.surname, '') AS surname,
       COALESCE(u.email, '') AS email, COALESCE(u.phone, '') AS phone,
       COALESCE(u.address.postcode, '') AS postcode, COALESCE(u.address.city, '') AS city,
       COALESCE(u.address.street, '') AS street, COALESCE(u.address.street_number, '') AS street_number,
       COALESCE(u.address.flat_number, '') AS flat_number"""

REFEREE_DIRECTORY_SQL = f"""
SELECT u.referee_id, {_CONTACT_SQL}
FROM users u WHERE u.referee_id IS NOT NULL
"""

REFEREE_PROFILES_SQL = f"""
WITH lic AS (
    SELECT l.referee_id,
           list(struct_pack(license_number := l.license_number, license_name := {_KIND_SQL},
                            issued_at := l.issued_at, expire_at := l.expire_at)
                ORDER BY l.license_number, {_KIND_SQL}, l.issued_at, l.expire_at) AS licenses
    FROM licenses l WHERE l.license_name_id BETWEEN 1 AND 5
    GROUP BY l.referee_id)
SELECT u.referee_id, {_CONTACT_SQL}, COALESCE(lic.licenses, []) AS licenses
FROM users u LEFT JOIN lic ON lic.referee_id = u.referee_id
WHERE u.referee_id IS NOT NULL AND u.deleted_at IS NULL
"""

REFEREE_LICENSES_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT l.id AS license_id, l.referee_id, p.name, p.surname, p.email, p.phone, l.license_number,
       {_KIND_SQL} AS license_name, l.issued_at, l.expire_at
FROM licenses l JOIN people p ON p.referee_id = l.referee_id
"""

LICENSED_REFEREES_SQL = """
SELECT referee_id, max(expire_at) AS latest_expiry
FROM licenses WHERE expire_at >= DATE '2026-06-15'
GROUP BY referee_id
"""

AVAILABLE_REFEREES_SQL = f"""
WITH {_PEOPLE_SQL}
SELECT DISTINCT v.available_date, v.referee_id, COALESCE(p.name, '') AS name,
       COALESCE(p.surname, '') AS surname, COALESCE(p.email, '') AS email, COALESCE(p.phone, '') AS phone
FROM availability v JOIN people p ON p.referee_id = v.referee_id
WHERE v.available_date BETWEEN DATE '2026-06-15' AND DATE '2026-06-28'
  AND p.deleted_at IS NULL
  AND NOT EXISTS (
      SELECT 1 FROM match_assignments a JOIN matches m ON m.id = a.match_id
      WHERE a.referee_id = v.referee_id AND a.assignment_status = 'accepted'
        AND CAST(m.match_start AS DATE) = v.available_date)
"""

REFEREE_REVIEWS_SQL = """
WITH r AS (
    SELECT referee_id,
           CAST(round(CAST(sum(rating) AS DECIMAL(38,10)) / count(*), 4) AS DECIMAL(10,4)) AS average,
           count(*) AS review_count,
           list(struct_pack(review_id := id, match_id := match_id, rating := rating,
                            created_at := created_at, created_by := created_by)
                ORDER BY created_at DESC, id DESC) AS reviews
    FROM reviews GROUP BY referee_id)
SELECT u.referee_id, COALESCE(r.average, CAST(0 AS DECIMAL(10,4))) AS average,
       COALESCE(r.review_count, 0) AS review_count, COALESCE(r.reviews, []) AS reviews
FROM (SELECT DISTINCT referee_id FROM users WHERE referee_id IS NOT NULL) u
LEFT JOIN r ON r.referee_id = u.referee_id
"""

REFEREE_REVIEWS_FLAT_SQL = """
SELECT referee_id, id AS review_id, match_id, rating, created_at, created_by FROM reviews
"""
