"""Validate not-null, unique and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, get, when

from earshot.functions.planning import typed_literal

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


class ConstraintError(ValueError):
    """Raised when tables violate their constraints and must not be published."""


@dataclass(frozen=True)
class Rule:
    """A single-column constraint. ``parent`` is the table that a foreign key references."""

    table_name: str
    column_name: str
    rule_name: str
    parent: str | None = None


def not_null(table: str, *columns: str) -> list[Rule]:
    """Build not-null rules. Each row with a null counts as one violation."""
    return [Rule(table, column, "not_null") for column in columns]


def unique(table: str, column: str) -> list[Rule]:
    """Build a uniqueness rule. Each duplicated non-null value counts as one violation."""
    return [Rule(table, column, "unique")]


def primary_key(table: str, column: str) -> list[Rule]:
    """Build the not-null and uniqueness rules for a primary key column."""
    return not_null(table, column) + unique(table, column)


def foreign_keys(table: str, **parents: str) -> list[Rule]:
    """Build foreign key rules, violated by each non-null row with no same-column parent match."""
    return [
        Rule(table, column, "foreign_key", parent) for column, parent in parents.items()
    ]


# Bridge tables hold one genre per track or artist, so joining through them never fans out plays.
STAR_RULES = (
    *primary_key("dim_date", "date_key"),
    *not_null(
        "dim_date", "full_date", "calendar_year", "calendar_month", "calendar_day"
    ),
    *not_null("dim_date", "month_name", "weekday_name"),
    *primary_key("dim_artist", "artist_id"),
    *primary_key("dim_album", "album_id"),
    *primary_key("dim_genre", "genre_id"),
    *primary_key("dim_genre", "genre_name"),
    *primary_key("dim_track", "track_id"),
    *foreign_keys("dim_track", artist_id="dim_artist", album_id="dim_album"),
    *primary_key("bridge_track_genre", "track_id"),
    *not_null("bridge_track_genre", "genre_id"),
    *foreign_keys("bridge_track_genre", track_id="dim_track", genre_id="dim_genre"),
    *primary_key("bridge_artist_genre", "artist_id"),
    *not_null("bridge_artist_genre", "genre_id"),
    *foreign_keys("bridge_artist_genre", artist_id="dim_artist", genre_id="dim_genre"),
    *primary_key("fact_plays", "listen_id"),
    *not_null("fact_plays", "date_key", "track_id", "played_at", "genre_id"),
    *foreign_keys(
        "fact_plays",
        date_key="dim_date",
        track_id="dim_track",
        artist_id="dim_artist",
        album_id="dim_album",
        genre_id="dim_genre",
    ),
)


def _rule_value_expr(rule_no: int, rule: Rule, in_parent: bool, dtype: str) -> str:
    """Build SQL for the rule number (null if the row is irrelevant), value and parent flag.

    The value goes in either a bigint or a string column, so integer keys are never cast to strings.
    """
    column = f"`{rule.column_name}`"
    if rule.rule_name == "not_null":
        return (
            f"if({column} IS NULL, {rule_no}, null), bigint(null), string(null), false"
        )
    int_expr, str_expr = (
        (column, "null") if dtype in _INTEGER_TYPES else ("null", column)
    )
    return f"if({column} IS NULL, null, {rule_no}), bigint({int_expr}), string({str_expr}), {in_parent}"


def _extract_rule_values(
    df: DataFrame, rules: Sequence[Rule], table_name: str, in_parent: bool
) -> DataFrame:
    """Unpivot the values needed by a table's rules, or by rules referencing it if ``in_parent``."""
    dtypes = dict(df.dtypes)
    value_exprs = [
        _rule_value_expr(rule_no, rule, in_parent, dtypes[rule.column_name])
        for rule_no, rule in enumerate(rules)
        if (rule.parent if in_parent else rule.table_name) == table_name
    ]
    stack_expr = f"stack({len(value_exprs)}, {', '.join(value_exprs)}) AS (rule_no, number, text, in_parent)"
    return df.selectExpr(stack_expr).filter("rule_no IS NOT NULL")


def count_violations(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    parents: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per rule with its ``violations`` count, including zero counts.

    Foreign keys are checked against ``parents``, which defaults to ``tables``. The values for all
    rules go through a single ``groupBy``. Partial aggregation runs before the shuffle, so heavily
    skewed values add no extra cost.
    """
    checked_tables = dict.fromkeys(rule.table_name for rule in rules)
    parent_tables = dict.fromkeys(rule.parent for rule in rules if rule.parent)
    value_dfs = [
        _extract_rule_values(tables[name], rules, name, False)
        for name in checked_tables
    ]
    value_dfs += [
        _extract_rule_values((parents or tables)[name], rules, name, True)
        for name in parent_tables
    ]
    rule_values = reduce(DataFrame.union, value_dfs)
    rule_labels = typed_literal(
        [vars(rule) for rule in rules],
        "array<struct<table_name string, column_name string, rule_name string>>",
    )
    rule_label = get(rule_labels, col("rule_no"))
    row_count = count_if(~col("in_parent"))
    violations = (
        when(rule_label["rule_name"] == "unique", (row_count > 1).cast("bigint"))
        .when(bool_or("in_parent"), 0)
        .otherwise(row_count)
    )
    per_value = rule_values.groupBy("rule_no", "number", "text").agg(
        violations.alias("violations")
    )
    zero_counts = rule_values.sparkSession.range(0, len(rules), 1, 1).selectExpr(
        "int(id)", "0L"
    )
    return (
        per_value.select("rule_no", "violations")
        .union(zero_counts)
        .groupBy("rule_no")
        .agg(rule_label.alias("rule"), F.sum("violations").alias("violations"))
        .select("rule.*", "violations")
    )


def enforce(
    tables: Mapping[str, DataFrame],
    rules: Sequence[Rule],
    parents: Mapping[str, DataFrame] | None = None,
) -> None:
    """Raise :class:`ConstraintError` listing all violated rules, if there are any."""
    violated_rules = (
        count_violations(tables, rules, parents).filter("violations > 0").collect()
    )
    if violated_rules:
        messages = (
            "{}.{} breaks {} {} times".format(*row) for row in sorted(violated_rules)
        )
        raise ConstraintError("; ".join(messages))
