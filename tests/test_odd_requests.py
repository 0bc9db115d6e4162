"""Requests with unusual bodies; all of them are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside.operators import match_changes
from courtside.operators.ingest import ingest_requests, validate_commands
from courtside.schema import SCHEMAS
from courtside.sources.league import load_league, load_requests
from tests import fixtures

NOW = dt.datetime(2026, 6, 10, 12)


def requests(spark, *rows):
    return spark.createDataFrame([(i, NOW, "POST", path, None, body) for i, (path, body) in enumerate(rows, 1)], SCHEMAS["requests"])


def outcomes(found):
    return [r["outcome"] for r in found.orderBy("request_id").collect()]


TEAM = '{"name": "a", "city": "b"}'


@pytest.mark.parametrize("repeats_allowed", ["true", "false"])
def test_a_body_is_one_object_and_nothing_else(spark, repeats_allowed):
    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", repeats_allowed)
    bodies = [TEAM, f" {TEAM}\n", TEAM + '{"x": 1}', TEAM + " x}", TEAM + "] {}", f"{TEAM},{TEAM}", '{"name": "a", "name": "c", "city": "b"}']
    found = outcomes(ingest_requests(requests(spark, *(("/admin/teams", b) for b in bodies))))
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
    assert found == ["ok", "ok", *["invalid_json"] * 4, "ok"]


def test_values_are_compared_to_their_last_character(spark):
    wage = '{"match_level": "plk", "match_role": "umpire", "fee": %s}'
    move = '{"match_id": 1, "match_start": "2026-07-01T10:00:00Z", "match_end": "2026-07-01T12:00:00Z%s"}'
    rows = [
        ("/admin/wages", wage % "0"), ("/admin/wages", wage % "-0.00000000001"),
        ("/register/confirm", '{"token": "ab12", "new_password": "x"}'), ("/register/confirm", '{"token": "ab12\\n", "new_password": "x"}'),
        ("/admin/match/reschedule", move % ""), ("/admin/match/reschedule", move % "\\n"),
        ("/referee/availability", '{"date": "2026-07-01"}'), ("/referee/availability", '{"date": "2026-07-01\\n"}'),
    ]
    assert outcomes(validate_commands(requests(spark, *rows))) == ["ok", "invalid_payload", "ok", "invalid_token", *["ok", "invalid_payload"] * 2]


def test_a_score_too_large_for_the_table_is_rejected_alone(spark):
    root = fixtures.write()
    league, log = load_league(spark, root), load_requests(spark, root)
    plain = match_changes.submit_scores(league, log).outcomes
    applied = plain.where("outcome = 'applied'").agg(F.min("request_id")).first()[0]
    body = F.regexp_replace("body", r'(?<="home_team_points": )\d+', "3000000000")
    changed = log.withColumn("body", F.when(F.col("request_id") == applied, body).otherwise(F.col("body")))
    result = match_changes.submit_scores(league, changed)
    assert {r["request_id"]: r["outcome"] for r in result.outcomes.collect()}[applied] == "invalid_payload"
    assert result.outcomes.where("outcome = 'applied'").count() >= 1
    assert result.league["matches"].count() == league["matches"].count()
