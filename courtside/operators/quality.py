"""Constraint audit of a league snapshot.

Spark enforces no keys on Parquet, so every rule of the schema is checked
here: repeated ids, unique columns, required columns, enum domains, text
lengths and foreign keys.  One row per (table, constraint, row id) violated;
the constraint is ``<column>_<kind>`` (composite uniques join their columns
with ``_``).  Team (name, city) repeats are allowed.

Row-local rules run as one pass per table that builds an array of violated
rule names and explodes it.  All other rules are about keys: values that one row
owns and others may refer to.  One shuffle of all keys counts the owners of each
value, and every value must have exactly one.  The few that don't are saved and
joined back to the rows that hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators.commands import materialize
from courtside.schema import (
    ADDRESS_NULLABLE,
    ENUMS,
    LEAGUE_TABLES,
    NAME_COLUMNS,
    NAME_MAX,
    NULLABLE,
    POSTCODE_MAX,
    SCHEMAS,
    TEXT_MAX,
)
from courtside.sources.league import League

# Unique columns besides the id (null values never clash).
UNIQUE: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("users", ("email",)),
    ("users", ("referee_id",)),
    ("licenses", ("license_number",)),
    ("auth_tokens", ("token_hash",)),
    ("payouts", ("assignment_id",)),
    ("availability", ("referee_id", "available_date")),
    ("match_assignments", ("match_id", "referee_id")),
)

# Foreign keys to another table's column.
FOREIGN: tuple[tuple[str, str, str, str], ...] = (
    ("licenses", "referee_id", "users", "referee_id"),
    ("availability", "referee_id", "users", "referee_id"),
    ("matches", "venue_id", "venues", "id"),
    ("matches", "home_team_id", "teams", "id"),
    ("matches", "away_team_id", "teams", "id"),
    ("match_assignments", "referee_id", "users", "referee_id"),
    ("match_assignments", "match_id", "matches", "id"),
    ("payouts", "assignment_id", "match_assignments", "id"),
    ("payouts", "wages_id", "wages", "id"),
    ("reviews", "referee_id", "users", "referee_id"),
    ("reviews", "match_id", "matches", "id"),
    ("reviews", "created_by", "users", "id"),
    ("auth_tokens", "user_id", "users", "id"),
)

# Columns whose values belong to one row each.
OWNED: tuple[tuple[str, tuple[str, ...]], ...] = (*((t, ("id",)) for t in LEAGUE_TABLES), *UNIQUE)

# Rows of the league whose keys are counted in one task; a row has up to five keys.
ROWS_PER_TASK = 200_000

# Foreign keys to the fixed code tables: role in match 1-2, licence kind 1-5.
CODE_RANGES: tuple[tuple[str, str, int, int], ...] = (
    ("match_assignments", "role", 1, 2),
    ("wages", "role_in_match", 1, 2),
    ("licenses", "license_name_id", 1, 5),
)


def _text_limit(table: str, column: str) -> int:
    if column == "postcode":
        return POSTCODE_MAX
    if (table, column) in NAME_COLUMNS:
        return NAME_MAX
    return TEXT_MAX


def row_rules(table: str) -> list[tuple[Column, str]]:
    """(violation condition, constraint name) for rules decided by one row."""
    rules: list[tuple[Column, str]] = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name)
        if f.name not in NULLABLE[table]:
            rules.append((c.isNull(), f"{f.name}_not_null"))
        if isinstance(f.dataType, T.StructType):
            for sub in f.dataType.fields:
                s = F.col(f"{f.name}.{sub.name}")
                if sub.name not in ADDRESS_NULLABLE:
                    rules.append((c.isNotNull() & s.isNull(), f"{sub.name}_not_null"))
                if isinstance(sub.dataType, T.StringType):
                    rules.append((F.char_length(s) > _text_limit(table, sub.name), f"{sub.name}_length"))
        elif isinstance(f.dataType, T.StringType):
            rules.append((F.char_length(c) > _text_limit(table, f.name), f"{f.name}_length"))
        if (table, f.name) in ENUMS:
            rules.append((c.isNotNull() & ~c.isin(*ENUMS[(table, f.name)]), f"{f.name}_enum"))
    for t, col, lo, hi in CODE_RANGES:
        if t == table:
            rules.append((F.col(col).isNotNull() & ~F.col(col).between(lo, hi), f"{col}_fk"))
    return rules


def _row_violations(df: DataFrame, table: str) -> DataFrame:
    names = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for cond, name in row_rules(table)]))
    return df.select(F.col("id").alias("row_id"), F.explode(names).alias("constraint")).select(
        F.lit(table).alias("table_name"), "constraint", "row_id"
    )


def _keys(df: DataFrame, table: str) -> DataFrame:
    """Every key of every row: the columns it belongs to (their place in ``OWNED``),
    its value, whether the row owns it or refers to it, and the rule it is under."""

    def key(group: tuple[str, tuple[str, ...]], cols: tuple[str, ...], owner: bool, constraint: str) -> Column:
        # Parts of a composite key are numbers and dates, so a space keeps them apart.
        value = reduce(lambda a, b: F.concat(a, F.lit(" "), b), [F.col(c).cast("string") for c in cols])
        return F.struct(
            F.lit(OWNED.index(group)).alias("owned"), value.alias("value"), F.lit(owner).alias("owner"), F.lit(constraint).alias("constraint")
        )

    keys = [key((t, cols), cols, True, "id_pk" if cols == ("id",) else "_".join(cols) + "_unique") for t, cols in OWNED if t == table]
    keys += [key((parent, (parent_col,)), (col,), False, f"{col}_fk") for t, col, parent, parent_col in FOREIGN if t == table]
    return df.select(F.col("id").alias("row_id"), F.inline(F.array(*keys))).where(F.col("value").isNotNull())


def broken_keys(league: League) -> DataFrame:
    """(owned, value, owners) of each value that no row owns, or more than one.

    The number of tasks follows the number of rows, so that the values a task
    holds don't grow with the league."""
    rows = reduce(DataFrame.unionAll, [league[t].select("id") for t in LEAGUE_TABLES]).count()
    keys = reduce(DataFrame.unionAll, [_keys(league[t], t).select("owned", "value", "owner") for t in LEAGUE_TABLES])
    owners = keys.repartition(rows // ROWS_PER_TASK + 1, "owned", "value").groupBy("owned", "value").agg(F.count_if("owner").alias("owners"))
    return owners.where(F.col("owners") != 1)


def constraint_audit(league: League) -> DataFrame:
    broken = materialize(broken_keys(league))
    parts = [_row_violations(league[t], t) for t in LEAGUE_TABLES]
    for t in LEAGUE_TABLES:
        held = _keys(league[t], t).join(broken, ["owned", "value"]).where(F.col("owner") == (F.col("owners") > 1))
        parts.append(held.select(F.lit(t).alias("table_name"), "constraint", "row_id"))
    return reduce(DataFrame.unionByName, parts).distinct()


def _audit_sql() -> str:
    """Reference SQL for the audit, one SELECT per rule, written from the rule
    lists above (the schema's rules), not from the Spark plan."""
    parts = []

    def sel(table: str, name: str, where: str, row: str = "id") -> str:
        return f"SELECT '{table}' AS table_name, '{name}' AS \"constraint\", {row} AS row_id FROM {table} WHERE {where}"

    for t in LEAGUE_TABLES:
        for f in SCHEMAS[t].fields:
            if f.name not in NULLABLE[t]:
                parts.append(sel(t, f"{f.name}_not_null", f"{f.name} IS NULL"))
            if isinstance(f.dataType, T.StructType):
                for sub in f.dataType.fields:
                    if sub.name not in ADDRESS_NULLABLE:
                        parts.append(sel(t, f"{sub.name}_not_null", f"{f.name} IS NOT NULL AND {f.name}.{sub.name} IS NULL"))
                    if isinstance(sub.dataType, T.StringType):
                        parts.append(sel(t, f"{sub.name}_length", f"length({f.name}.{sub.name}) > {_text_limit(t, sub.name)}"))
            elif isinstance(f.dataType, T.StringType):
                parts.append(sel(t, f"{f.name}_length", f"length({f.name}) > {_text_limit(t, f.name)}"))
            if (t, f.name) in ENUMS:
                values = ", ".join(f"'{v}'" for v in ENUMS[(t, f.name)])
                parts.append(sel(t, f"{f.name}_enum", f"{f.name} IS NOT NULL AND {f.name} NOT IN ({values})"))
        parts.append(
            f"SELECT '{t}', 'id_pk', id FROM {t} WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
        )
    for t, col, lo, hi in CODE_RANGES:
        parts.append(sel(t, f"{col}_fk", f"{col} IS NOT NULL AND {col} NOT BETWEEN {lo} AND {hi}"))
    for t, cols in UNIQUE:
        on = " AND ".join(f"o.{c} = x.{c}" for c in cols)
        notnull = " AND ".join(f"x.{c} IS NOT NULL" for c in cols)
        parts.append(
            f"SELECT '{t}', '{'_'.join(cols)}_unique', x.id FROM {t} x WHERE {notnull} "
            f"AND (SELECT count(*) FROM {t} o WHERE {on}) > 1"
        )
    for t, col, parent, pcol in FOREIGN:
        parts.append(
            f"SELECT '{t}', '{col}_fk', x.id FROM {t} x WHERE x.{col} IS NOT NULL "
            f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{pcol} = x.{col})"
        )
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CONSTRAINT_AUDIT_SQL = _audit_sql()
