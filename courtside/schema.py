"""Declared schemas and domain constants of the league tables.

Every table is read with the schema below, never an inferred one.  Ids are
``bigint``; timestamps are ``timestamp_ntz`` holding UTC wall time.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("postcode", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("street_number", T.StringType()),
        T.StructField("flat_number", T.StringType()),
    ]
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


TS = T.TimestampNTZType()

_ISSUED = (
    ("id", T.LongType()),
    ("user_id", T.LongType()),
    ("token_hash", T.StringType()),
    ("created_at", TS),
    ("expire_time", TS),
    ("status", T.StringType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "users": _schema(
        ("id", T.LongType()),
        ("email", T.StringType()),
        ("password_hash", T.StringType()),
        ("name", T.StringType()),
        ("surname", T.StringType()),
        ("role", T.StringType()),
        ("phone", T.StringType()),
        ("created_at", TS),
        ("deleted_at", TS),
        ("referee_id", T.LongType()),
        ("address", ADDRESS),
    ),
    "licenses": _schema(
        ("id", T.LongType()),
        ("referee_id", T.LongType()),
        ("license_number", T.StringType()),
        ("license_name_id", T.LongType()),
        ("issued_at", T.DateType()),
        ("expire_at", T.DateType()),
    ),
    "availability": _schema(
        ("id", T.LongType()),
        ("referee_id", T.LongType()),
        ("available_date", T.DateType()),
    ),
    "teams": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("city", T.StringType()),
    ),
    "venues": _schema(
        ("id", T.LongType()),
        ("gym_name", T.StringType()),
        ("address", ADDRESS),
    ),
    "matches": _schema(
        ("id", T.LongType()),
        ("match_start", TS),
        ("match_end", TS),
        ("level_of_match", T.StringType()),
        ("venue_id", T.LongType()),
        ("home_team_id", T.LongType()),
        ("away_team_id", T.LongType()),
        ("status", T.StringType()),
        ("home_team_points", T.IntegerType()),
        ("away_team_points", T.IntegerType()),
    ),
    "match_assignments": _schema(
        ("id", T.LongType()),
        ("referee_id", T.LongType()),
        ("match_id", T.LongType()),
        ("role", T.LongType()),
        ("assignment_status", T.StringType()),
    ),
    "wages": _schema(
        ("id", T.LongType()),
        ("match_level", T.StringType()),
        ("role_in_match", T.LongType()),
        ("fee", T.DecimalType(10, 2)),
        ("valid_from", T.DateType()),
    ),
    "payouts": _schema(
        ("id", T.LongType()),
        ("assignment_id", T.LongType()),
        ("wages_id", T.LongType()),
        ("amount", T.DecimalType(10, 2)),
        ("status", T.StringType()),
        ("bank_transaction_id", T.StringType()),
        ("paid_at", TS),
    ),
    "reviews": _schema(
        ("id", T.LongType()),
        ("referee_id", T.LongType()),
        ("match_id", T.LongType()),
        ("rating", T.IntegerType()),
        ("created_at", TS),
        ("created_by", T.LongType()),
    ),
    "auth_tokens": _schema(
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("token_hash", T.StringType()),
        ("created_at", TS),
        ("expire_time", TS),
        ("last_used_at", TS),
    ),
    # One-time tokens issued for a change, with the new value.
    "set_password": _schema(*_ISSUED, ("new_password_hash", T.StringType())),
    "set_phone": _schema(*_ISSUED, ("new_phone", T.StringType())),
    "set_mail": _schema(*_ISSUED, ("new_mail", T.StringType())),
    # Opened confirmation links, in order of arrival.
    "mail_confirmations": _schema(("id", T.LongType()), ("received_at", TS), ("token", T.StringType())),
    "requests": _schema(
        ("request_id", T.LongType()),
        ("received_at", TS),
        ("method", T.StringType()),
        ("path", T.StringType()),
        ("token", T.StringType()),
        ("body", T.StringType()),
    ),
}

# The eleven tables that make up a league snapshot (the request log is input, not state).
LEAGUE_TABLES: tuple[str, ...] = (
    "users",
    "licenses",
    "availability",
    "teams",
    "venues",
    "matches",
    "match_assignments",
    "wages",
    "payouts",
    "reviews",
    "auth_tokens",
)

# Columns that may hold null, per table; every other column is required.
NULLABLE: dict[str, frozenset[str]] = {
    "users": frozenset({"password_hash", "phone", "deleted_at", "referee_id", "address"}),
    "licenses": frozenset(),
    "availability": frozenset(),
    "teams": frozenset(),
    "venues": frozenset(),
    "matches": frozenset({"home_team_points", "away_team_points"}),
    "match_assignments": frozenset(),
    "wages": frozenset(),
    "payouts": frozenset({"bank_transaction_id", "paid_at"}),
    "reviews": frozenset(),
    "auth_tokens": frozenset({"last_used_at"}),
}
# Inside a present address, street and flat number are optional.
ADDRESS_NULLABLE = frozenset({"street", "flat_number"})

# Enumerated value domains (exact, case-sensitive).
USER_ROLES = ("viewer", "admin", "referee")
MATCH_LEVELS = ("fiba", "plk", "centralna", "okregowa", "stazysta")
MATCH_STATUSES = ("scheduled", "completed", "cancelled")
ASSIGNMENT_STATUSES = ("pending", "accepted", "declined", "cancelled", "noshow")
PAYOUT_STATUSES = ("pending", "sent", "paid", "failed")

# Role in a match: code -> name.
MATCH_ROLES = {1: "crew_chief", 2: "umpire"}
# Licence kind: code -> name (the same five words as the match levels).
LICENSE_KINDS = {1: "fiba", 2: "plk", 3: "centralna", 4: "okregowa", 5: "stazysta"}

ENUMS: dict[tuple[str, str], tuple[str, ...]] = {
    ("users", "role"): USER_ROLES,
    ("matches", "level_of_match"): MATCH_LEVELS,
    ("matches", "status"): MATCH_STATUSES,
    ("match_assignments", "assignment_status"): ASSIGNMENT_STATUSES,
    ("wages", "match_level"): MATCH_LEVELS,
    ("payouts", "status"): PAYOUT_STATUSES,
}

# Longest allowed text, in characters: postcodes 6, personal names 100, other text 255.
POSTCODE_MAX = 6
NAME_MAX = 100
TEXT_MAX = 255
NAME_COLUMNS = frozenset({("users", "name"), ("users", "surname")})

# The clock of a snapshot when a job is given no other.
DEFAULT_AS_OF = "2026-06-15 12:00:00"

# Largest accepted request body, in UTF-8 bytes.
MAX_BODY_BYTES = 1024 * 1024
