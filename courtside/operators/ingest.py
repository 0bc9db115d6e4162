"""Strict ingest of the raw request log.

Each body-bearing route has a payload: an ordered list of fields with a JSON
type and a required flag.  A request is ``too_large`` above 1 MiB of UTF-8,
``invalid_json`` when the body is not one JSON object, carries a key the
route does not know (keys match case-sensitively) or a value of the wrong
JSON type, ``missing_fields`` when a required field is absent, null or ``""``
(0 and false count as present), else ``ok``.

Bodies are parsed once into Spark's VARIANT type; field types are read from
``schema_of_variant`` so that the number 5 and the string "5" stay apart.
Everything runs as built-in expressions in one pass over the log.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.columns import HEX_TEXT, iso_date, rfc3339_utc
from courtside.schema import MATCH_LEVELS, MAX_BODY_BYTES


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # str, int, float, bool, int_array, confirmations
    required: bool = True


def _f(name: str, kind: str = "str", required: bool = True) -> Field:
    return Field(name, kind, required)


# Payload of every body-bearing route, fields in payload order.
ROUTES: dict[str, tuple[Field, ...]] = {
    "POST /login": (_f("email"), _f("password")),
    "POST /forgotPassword/": (_f("email"),),
    "POST /forgotPassword/confirm": (_f("token"), _f("new_password")),
    "POST /register/": (_f("email"), _f("name"), _f("surname")),
    "POST /register/confirm": (_f("token"), _f("new_password")),
    "POST /user/profile": (
        _f("postcode", required=False),
        _f("city", required=False),
        _f("street", required=False),
        _f("street_number", required=False),
        _f("flat_number", required=False),
    ),
    "POST /user/applyReferee": (
        _f("phone"),
        _f("postcode"),
        _f("city"),
        _f("street", required=False),
        _f("street_number"),
        _f("flat_number", required=False),
    ),
    "POST /user/setPhone": (_f("phone"),),
    "POST /user/setPhone/confirm": (_f("token"),),
    "POST /user/changePassword/confirm": (_f("token"), _f("new_password")),
    "POST /user/rate": (_f("referee_id", "int"), _f("match_id", "int"), _f("rating", "int")),
    "POST /referee/availability": (_f("date"),),
    "DELETE /referee/availability": (_f("date"),),
    "POST /referee/license": (_f("license_number"), _f("license_name"), _f("accept", "bool")),
    "POST /referee/assignment/respond": (_f("match_id", "int"), _f("accept", "bool")),
    "POST /referee/assignment/cancel": (_f("match_id", "int"),),
    "POST /referee/match/score": (
        _f("match_id", "int"),
        _f("home_team_points", "int"),
        _f("away_team_points", "int"),
    ),
    "POST /admin/wages": (_f("match_level"), _f("match_role"), _f("fee", "float")),
    "POST /admin/teams": (_f("name"), _f("city")),
    "POST /admin/venues": (
        _f("gym_name"),
        _f("postcode"),
        _f("city"),
        _f("street", required=False),
        _f("street_number"),
        _f("flat_number", required=False),
    ),
    "POST /admin/matches": (
        _f("home_team_name"),
        _f("away_team_name"),
        _f("venue_name"),
        _f("match_level"),
        _f("match_start"),
        _f("match_end"),
    ),
    "POST /admin/match/cancel": (_f("match_id", "int"),),
    "POST /admin/match/reschedule": (_f("match_id", "int"), _f("match_start"), _f("match_end")),
    "POST /admin/match/assign": (_f("match_id", "int"), _f("referee_id", "int"), _f("role")),
    "POST /admin/match/assignment/revoke": (_f("match_id", "int"), _f("referee_id", "int")),
    "POST /admin/assignment/noshow": (_f("match_id", "int"), _f("referee_id", "int")),
    "POST /admin/payouts/pending": (_f("referee_ids", "int_array", False), _f("all", "bool", False)),
    "POST /admin/payouts/sent": (_f("referee_ids", "int_array", False), _f("all", "bool", False)),
    "POST /admin/payouts/confirm": (_f("confirmations", "confirmations"),),
}

# Fields of one bank confirmation and their JSON kinds; none is required.
CONFIRMATION_FIELDS = (("payout_id", "int"), ("bank_transaction_id", "str"), ("status", "str"))

SPARK_TYPE = {
    "str": "string",
    "int": "bigint",
    "float": "decimal(38,10)",
    "bool": "boolean",
    "int_array": "array<bigint>",
}


def route_of(method: Column, path: Column) -> Column:
    """``METHOD /path`` with any query string removed."""
    return F.concat(method, F.lit(" "), F.regexp_replace(path, r"\?.*$", ""))


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def route_filter(routes: list[str]) -> Column:
    """A method and path test Parquet can evaluate at the scan, before parsing.

    Built as one SQL expression (equality and prefix tests only), so the
    scan receives it as pushed filters."""
    terms = []
    for r in routes:
        method, path = r.split(" ", 1)
        terms.append(
            f"(method = {_sql_text(method)} AND (path = {_sql_text(path)} OR startswith(path, {_sql_text(path + '?')})))"
        )
    return F.expr(" OR ".join(terms))


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; repeated deliveries are identical copies."""
    return requests.dropDuplicates(["request_id"])


# JSON types a field of each kind accepts, as named by schema_of_variant.
# VOID is JSON null, which decodes to "absent" for every kind.
ACCEPTED_TYPES = {
    "str": ("STRING", "VOID"),
    "int": ("BIGINT", "VOID"),
    "float": ("BIGINT", "DOUBLE", "FLOAT", "VOID"),
    "bool": ("BOOLEAN", "VOID"),
    "int_array": ("ARRAY<BIGINT>", "ARRAY<VOID>", "VOID"),
    "confirmations": ("VOID",),
}


def kind_accepts_sql(kind: str, t: str) -> str:
    """SQL text: whether a JSON value of type ``t`` fits a payload field of ``kind``
    (both arguments are SQL expressions)."""
    branches = []
    for k, types in ACCEPTED_TYPES.items():
        test = f"{t} IN ({', '.join(_sql_text(x) for x in types)})"
        if k == "float":
            test += f" OR startswith({t}, 'DECIMAL(')"
        if k == "confirmations":
            test += f" OR startswith({t}, 'ARRAY<')"
        branches.append(f"WHEN {kind} = {_sql_text(k)} THEN ({test})")
    return f"coalesce(CASE {' '.join(branches)} ELSE false END, false)"


ROUTE_CONFIG_TYPE = (
    "map<string,struct<keys:array<string>,types:map<string,string>,required:array<string>,strings:array<string>>>"
)


def _route_config() -> Column:
    """route -> (allowed keys in order, key -> kind, required keys, string keys).

    Written as one JSON literal read with from_json, a single constant the
    optimizer folds, rather than hundreds of literal expressions."""
    cfg = {
        route: {
            "keys": [f.name for f in fields],
            "types": {f.name: f.kind for f in fields},
            "required": [f.name for f in fields if f.required],
            "strings": [f.name for f in fields if f.kind == "str"],
        }
        for route, fields in ROUTES.items()
    }
    return F.from_json(F.lit(json.dumps(cfg)), ROUTE_CONFIG_TYPE)


def _confirmations_ok_sql() -> str:
    """SQL text: every confirmation is null or an object of known keys with the
    right types."""
    allowed = ", ".join(_sql_text(n) for n, _ in CONFIRMATION_FIELDS)
    fields = " AND ".join(
        f"(schema_of_variant(try_variant_get(e, '$.{n}', 'variant')) IS NULL OR "
        + kind_accepts_sql(_sql_text(k), f"schema_of_variant(try_variant_get(e, '$.{n}', 'variant'))")
        + ")"
        for n, k in CONFIRMATION_FIELDS
    )
    item = (
        "schema_of_variant(e) = 'VOID' OR (startswith(schema_of_variant(e), 'OBJECT') AND "
        f"size(array_except(map_keys(try_variant_get(e, '$', 'map<string,variant>')), array({allowed}))) = 0 AND {fields})"
    )
    return f"coalesce(forall(try_variant_get(payload, '$.confirmations', 'array<variant>'), e -> {item}), true)"


def parse_requests(requests: DataFrame, routes: list[str] | None = None) -> DataFrame:
    """Ingest outcome per request of the body-bearing routes, with the parsed body.

    Columns: request_id, received_at, token, route, outcome, missing_fields and
    ``payload`` (the body as VARIANT, null unless the body parsed).  The checks
    are generic map operations driven by a constant per-route configuration,
    so the expression does not grow with the number of routes."""
    names = list(ROUTES) if routes is None else routes
    # An object may repeat a key, whatever the caller's session says.
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    req = dedupe_requests(
        requests.where(route_filter(names)).select("request_id", "received_at", "method", "path", "token", "body")
    )
    body = F.col("body")
    too_large = F.octet_length(body) > MAX_BODY_BYTES
    trimmed = F.trim(body, F.lit(" \t\r\n"))
    # The parser stops behind the first value.  As the first element of an array
    # that the request id closes, a body with anything behind its object fails.
    closed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), F.col("request_id").cast("string"), F.lit("]")))
    parsed = F.when(~too_large & trimmed.startswith("{") & trimmed.endswith("}"), closed)
    whole = F.try_variant_get("closed", "$[1]", "bigint") == F.col("request_id")
    req = req.select(
        "request_id",
        "received_at",
        "token",
        route_of(F.col("method"), F.col("path")).alias("route"),
        F.coalesce(too_large, F.lit(False)).alias("too_large"),
        parsed.alias("closed"),
    ).where(F.col("route").isin(names))
    req = req.withColumn("payload", F.when(whole, F.try_variant_get("closed", "$[0]", "variant"))).drop("closed")
    fields_of = F.try_variant_get(F.col("payload"), "$", "map<string,variant>")
    req = req.select("*", fields_of.alias("fields"), F.element_at(_route_config(), F.col("route")).alias("cfg"))
    req = req.select("*", F.transform_values("fields", lambda k, v: F.schema_of_variant(v)).alias("ftypes"))
    cfg, ftypes, fields = F.col("cfg"), F.col("ftypes"), F.col("fields")
    unknown = F.size(F.array_except(F.map_keys(ftypes), cfg["keys"])) > 0
    types_ok = F.expr(f"forall(map_entries(ftypes), e -> {kind_accepts_sql('element_at(cfg.types, e.key)', 'e.value')})")
    conf_ok = F.when(F.col("route") == "POST /admin/payouts/confirm", F.expr(_confirmations_ok_sql())).otherwise(F.lit(True))

    def is_missing(name: Column) -> Column:
        t = F.element_at(ftypes, name)
        blank = F.array_contains(cfg["strings"], name) & (
            F.try_variant_get(F.element_at(fields, name), "$", "string") == ""
        )
        return t.isNull() | (t == "VOID") | F.coalesce(blank, F.lit(False))

    missing = F.filter(cfg["required"], is_missing)
    outcome = (
        F.when(F.col("too_large"), "too_large")
        .when(fields.isNull(), "invalid_json")
        .when(unknown | ~types_ok | ~conf_ok, "invalid_json")
        .when(F.size(missing) > 0, "missing_fields")
        .otherwise("ok")
    )
    return (
        req.select("*", missing.alias("missing_all"))
        .select("*", outcome.alias("outcome"))
        .select(
            "request_id",
            "received_at",
            "token",
            "route",
            "outcome",
            F.when(F.col("outcome") == "missing_fields", F.col("missing_all"))
            .otherwise(F.array().cast("array<string>"))
            .alias("missing_fields"),
            F.when(F.col("outcome") != "too_large", F.col("payload")).alias("payload"),
        )
    )


def ingest_requests(requests: DataFrame) -> DataFrame:
    """Ingest outcome per request id: request_id, route, outcome, missing_fields."""
    return parse_requests(requests).select("request_id", "route", "outcome", "missing_fields")


def _confirmation(e: Column) -> Column:
    return F.struct(*[F.try_variant_get(e, f"$.{n}", SPARK_TYPE[k]).alias(n) for n, k in CONFIRMATION_FIELDS])


def _typed(f: Field) -> Column:
    if f.kind == "confirmations":
        arr = F.try_variant_get(F.col("payload"), "$.confirmations", "array<variant>")
        return F.transform(arr, _confirmation).alias(f.name)
    return F.try_variant_get(F.col("payload"), f"$.{f.name}", SPARK_TYPE[f.kind]).alias(f.name)


def typed_fields(*routes: str) -> list[Column]:
    """The payload fields of the routes as typed columns read from ``payload``;
    a field shared by several routes appears once."""
    cols: dict[str, Column] = {}
    for r in routes:
        for f in ROUTES[r]:
            cols.setdefault(f.name, _typed(f))
    return list(cols.values())


def all_typed_commands(parsed: DataFrame) -> DataFrame:
    """Ingest-ok requests of every route with their payload as typed columns
    (fields a route lacks are null) and a ``route_key`` fit for partitioning."""
    return parsed.where(F.col("outcome") == "ok").select(
        "request_id",
        "received_at",
        F.col("token").alias("session_token"),
        "route",
        F.regexp_replace(F.col("route"), "[^A-Za-z0-9]+", "_").alias("route_key"),
        *typed_fields(*ROUTES),
    )


def quarantined(parsed: DataFrame) -> DataFrame:
    """Requests that failed ingest, with the reason and the missing fields."""
    return parsed.where(F.col("outcome") != "ok").select("request_id", "route", "outcome", "missing_fields")


# --- value rules -------------------------------------------------------------

EMAIL = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}\z"

TOKEN_ROUTES = (
    "POST /forgotPassword/confirm",
    "POST /register/confirm",
    "POST /user/changePassword/confirm",
    "POST /user/setPhone/confirm",
)


def _get(name: str, kind: str = "str") -> Column:
    return F.try_variant_get(F.col("payload"), f"$.{name}", SPARK_TYPE[kind])


def _rule_reason(route: Column) -> Column:
    """First failed value rule for the route, or null."""
    levels = F.lit(list(MATCH_LEVELS))
    level_bad = ~F.array_contains(levels, _get("match_level"))
    start, end = rfc3339_utc(_get("match_start")), rfc3339_utc(_get("match_end"))
    times_bad = start.isNull() | end.isNull() | (start >= end)
    postcode = F.encode(_get("postcode"), "UTF-8")
    postcode_bad = (F.octet_length(postcode) != 6) | (F.substring(postcode, 3, 1) != F.unhex(F.lit("2D")))
    return (
        F.when(route.isin("POST /register/", "POST /forgotPassword/") & ~_get("email").rlike(EMAIL), "invalid_email")
        .when((route == "POST /admin/venues") & postcode_bad, "invalid_payload")
        .when((route == "POST /user/rate") & ~_get("rating", "int").between(1, 5), "invalid_payload")
        .when((route == "POST /admin/wages") & (F.try_variant_get(F.col("payload"), "$.fee", "double") < 0), "invalid_payload")
        .when(route.isin("POST /admin/wages", "POST /admin/matches") & level_bad, "invalid_payload")
        .when(route.isin("POST /admin/matches", "POST /admin/match/reschedule") & times_bad, "invalid_payload")
        .when(
            route.isin("POST /referee/availability", "DELETE /referee/availability") & iso_date(_get("date")).isNull(),
            "invalid_payload",
        )
        .when(route.isin(*TOKEN_ROUTES) & ~_get("token").rlike(HEX_TEXT), "invalid_token")
    )


def with_validation(parsed: DataFrame) -> DataFrame:
    """Adds ``check``: the ingest outcome if not ok, else the first failed value
    rule, else ``ok``."""
    return parsed.withColumn(
        "check",
        F.when(F.col("outcome") != "ok", F.col("outcome")).otherwise(F.coalesce(_rule_reason(F.col("route")), F.lit("ok"))),
    )


def validate_commands(requests: DataFrame) -> DataFrame:
    """Value rules on ingest-ok commands: request_id, route, outcome."""
    v = with_validation(parse_requests(requests))
    return v.where(F.col("outcome") == "ok").select("request_id", "route", F.col("check").alias("outcome"))
