"""Data-quality checks.  Each returns the violating rows; an empty result is a
pass.  Checks aggregate or window per key, so they scale like the tables they
read."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.config import DEFAULT_SETTINGS, Settings


def _as_text(col: Column, dtype: T.DataType) -> Column:
    """Key values as text: dates yyyy-MM-dd, numbers in plain decimal."""
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return col.cast("decimal(38,10)").cast("string")
    return col.cast("string")


def check_unique(targets: Sequence[tuple[str, DataFrame, str]], dealt: Mapping[str, Sequence[str]] | None = None) -> DataFrame:
    """(target, value, occurrences) for non-null values that repeat.
    ``targets`` holds (label, table, column).

    ``dealt`` names, by label, columns that the value determines and by which the
    table's rows are dealt to tasks already: then they are counted where they are."""
    frames = []
    for label, df, col in targets:
        dtype = df.schema[col].dataType
        frames.append(
            df.filter(F.col(col).isNotNull())
            .groupBy(*(dealt or {}).get(label, ()), col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .filter("occurrences > 1")
            .select(F.lit(label).alias("target"), _as_text(F.col(col), dtype).alias("value"),
                    "occurrences")
        )
    return reduce(DataFrame.unionByName, frames)


def check_not_null(targets: Sequence[tuple[str, DataFrame, Sequence[str]]]) -> DataFrame:
    """(target, null_rows) for columns holding nulls; one pass per table."""
    frames = []
    for table, df, cols in targets:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        stacked = counts.select(
            F.explode(
                F.array(*[
                    F.struct(F.lit(f"{table}.{c}").alias("target"), F.col(c).alias("null_rows"))
                    for c in cols
                ])
            ).alias("s")
        ).select("s.target", "s.null_rows")
        frames.append(stacked.filter("null_rows > 0"))
    return reduce(DataFrame.unionByName, frames)


def check_accepted_values(
    targets: Sequence[tuple[str, DataFrame, str, Sequence[str]]]
) -> DataFrame:
    """(target, value, occurrences) for non-null values outside the allowed list."""
    frames = []
    for label, df, col, allowed in targets:
        frames.append(
            df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(label).alias("target"), F.col(col).cast("string").alias("value"),
                    "occurrences")
        )
    return reduce(DataFrame.unionByName, frames)


def check_relationship(
    targets: Sequence[tuple[str, DataFrame, str, DataFrame, str]]
) -> DataFrame:
    """(target, value, occurrences) for non-null child keys missing from the
    parent.  ``targets`` holds (label, child, child column, parent, parent column)."""
    frames = []
    for label, child, ccol, parent, pcol in targets:
        keys = parent.select(F.col(pcol).alias(ccol)).distinct()
        frames.append(
            child.filter(F.col(ccol).isNotNull())
            .join(keys, ccol, "left_anti")
            .groupBy(ccol)
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(label).alias("target"), F.col(ccol).cast("string").alias("value"),
                    "occurrences")
        )
    return reduce(DataFrame.unionByName, frames)


def check_columns(
    unique: Sequence[tuple[str, DataFrame, str]] = (),
    not_null: Sequence[tuple[str, DataFrame, Sequence[str]]] = (),
    accepted: Sequence[tuple[str, DataFrame, str, Sequence[str]]] = (),
    related: Sequence[tuple[str, DataFrame, str, DataFrame, str]] = (),
) -> DataFrame:
    """The rows of the four checks above as (check, target, value, occurrences), from one scan of each table.

    The arguments are those of the checks, and a table is told by its label up to
    the first dot.  Each of its rows names the values that some check has to
    count, and all counts are one aggregation.  A null column is a null value.
    """
    tables: dict[str, DataFrame] = {}
    findings: dict[str, list[Column]] = {}

    def count(check: str, target: str, df: DataFrame, value: Column, when: Column) -> None:
        table = target.split(".")[0]
        tables.setdefault(table, df)
        found = F.struct(F.lit(check).alias("check"), F.lit(target).alias("target"), value.alias("value"))
        findings.setdefault(table, []).append(F.when(when, found))

    for target, df, col in unique:
        count("check_unique", target, df, _as_text(F.col(col), df.schema[col].dataType), F.col(col).isNotNull())
    for table, df, cols in not_null:
        for col in cols:
            count("check_not_null", f"{table}.{col}", df, F.lit(None).cast("string"), F.col(col).isNull())
    for target, df, col, allowed in accepted:
        count("check_accepted_values", target, df, F.col(col).cast("string"), ~F.col(col).isin(*allowed))
    for target, df, col, _, _ in related:
        count("check_relationship", target, df, F.col(col).cast("string"), F.col(col).isNotNull())

    named = [df.select(F.explode(F.array_compact(F.array(*findings[t]))).alias("f")).select("f.*") for t, df in tables.items()]
    counts = reduce(DataFrame.unionByName, named).groupBy("check", "target", "value").agg(F.count(F.lit(1)).alias("occurrences"))
    counts = counts.filter((F.col("check") != "check_unique") | (F.col("occurrences") > 1))
    if not related:
        return counts
    parents = [
        parent.select(F.lit("check_relationship").alias("check"), F.lit(target).alias("target"), F.col(col).cast("string").alias("value"))
        for target, _, _, parent, col in related
    ]
    return counts.join(reduce(DataFrame.unionByName, parents).distinct(), ["check", "target", "value"], "left_anti")


def check_concept_map(concept_map: DataFrame) -> DataFrame:
    """Metrics mixing units or balance types, and repeated priorities."""
    mixed = (
        concept_map.groupBy("metric")
        .agg(F.count_distinct("unit").alias("u"), F.count_distinct("balance_type").alias("b"))
        .filter("u > 1 or b > 1")
        .select("metric", F.lit("mixed unit or balance type").alias("problem"))
    )
    dup = (
        concept_map.groupBy("metric", "priority")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("metric", F.concat(F.lit("duplicate priority "), F.col("priority").cast("string"))
                .alias("problem"))
    )
    return mixed.unionByName(dup)


def check_versions_differ(versions: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Consecutive versions whose values lie within the restatement tolerance."""
    v, p = F.col("value"), F.col("previous_version_value")
    within = F.abs(v - p) <= F.lit(settings.restatement_tolerance) * F.greatest(F.abs(v), F.abs(p))
    return versions.filter(p.isNotNull() & within).select(
        "version_id", "fact_key", "version_number", "value", "previous_version_value"
    )


def check_one_current(versions: DataFrame, dealt: Sequence[str] = ()) -> DataFrame:
    """Facts without exactly one current version.  ``dealt``: columns that the fact
    determines and by which rows are dealt already, here and below."""
    return (
        versions.groupBy(*dealt, "fact_key")
        .agg(F.count_if("is_current").alias("current_versions"))
        .filter("current_versions != 1")
        .select("fact_key", "current_versions")
    )


def check_contiguous(versions: DataFrame, dealt: Sequence[str] = ()) -> DataFrame:
    """Misnumbered versions, empty windows, and windows not ending where the
    next begins."""
    w = Window.partitionBy(*dealt, "fact_key").orderBy("valid_from", "version_number", "version_id")
    v = versions.select(
        "version_id", "fact_key", "version_number",
        F.row_number().over(w).cast("int").alias("expected_version"),
        "valid_from", "valid_to",
        F.lead("valid_from").over(w).alias("next_valid_from"),
    )
    vt, vf, nxt = F.col("valid_to"), F.col("valid_from"), F.col("next_valid_from")
    bad = (
        (F.col("version_number") != F.col("expected_version"))
        | (vt.isNotNull() & (vt <= vf))
        | (nxt.isNotNull() & ~vt.eqNullSafe(nxt))
    )
    return v.filter(bad)


def check_no_overlap(fundamentals: DataFrame, dealt: Sequence[str] = ()) -> DataFrame:
    """Empty or overlapping knowledge windows among versions of one fact."""
    w = Window.partitionBy(*dealt, "fact_key").orderBy("valid_from", "version_id")
    v = fundamentals.select(
        "version_id", "fact_key", "valid_from", "valid_to",
        F.lead("valid_from").over(w).alias("next_valid_from"), "is_derived",
    )
    vt, vf, nxt = F.col("valid_to"), F.col("valid_from"), F.col("next_valid_from")
    bad = (vt.isNotNull() & (vt <= vf)) | (nxt.isNotNull() & (vt.isNull() | (vt > nxt)))
    return v.filter(bad)


def check_screen(screen: DataFrame) -> DataFrame:
    """Repeated (ticker, month-end) rows and scores outside 0 <= score <=
    available <= 9."""
    dups = (
        screen.groupBy("ticker", "as_of_date")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .select("ticker", "as_of_date", F.lit("duplicate row").alias("problem"))
    )
    s, a = F.col("f_score"), F.col("f_score_signals_available")
    bad = screen.filter((s < 0) | (s > a) | (a > 9)).select(
        "ticker", "as_of_date", F.lit("score out of range").alias("problem")
    )
    return dups.unionByName(bad)


def check_expected(
    actual: DataFrame,
    expected: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """Null-safe comparison of ``actual`` with a table of expected answers.

    ``expected`` holds the keys, the expected values and a boolean
    ``must_exist``: true rows must be present with equal values (nulls equal),
    false rows must be absent.  Returns (keys..., problem) for every failure:
    'missing', 'mismatch' or 'unexpected'.
    """
    a = actual.select(*keys, *[F.col(v).alias(f"_a_{v}") for v in values],
                      F.lit(True).alias("_present"))
    cond = [expected[k].eqNullSafe(a[k]) for k in keys]
    joined = expected.join(a, reduce(lambda x, y: x & y, cond), "left")
    same = reduce(
        lambda x, y: x & y,
        [expected[v].eqNullSafe(F.col(f"_a_{v}")) for v in values],
        F.lit(True),
    )
    present = F.col("_present").isNotNull()
    problem = (
        F.when(expected["must_exist"] & ~present, F.lit("missing"))
        .when(expected["must_exist"] & ~same, F.lit("mismatch"))
        .when(~expected["must_exist"] & present, F.lit("unexpected"))
    )
    return joined.select(*[expected[k] for k in keys], problem.alias("problem")).filter(
        F.col("problem").isNotNull()
    ).distinct()


def check_answers(expected: DataFrame, fundamentals: DataFrame, screen: DataFrame) -> DataFrame:
    """Expected answers that the built tables do not give.

    An answer names a value of ``fundamentals`` as known on ``as_of_date``, or a
    score of the screen at that month-end, and expects that it ``equals``
    ``expected_value``, ``exists`` or is ``absent``.  Returns the answer with
    ``actual_value`` and ``problem``: 'missing', 'mismatch' or 'unexpected'.
    """
    known = fundamentals.select(
        "ticker", F.col("metric").alias("item"), "period_grain", "period_end", "valid_from", "valid_to", "value"
    )
    asked = expected.filter("target = 'fundamentals'")
    day = F.col("as_of_date")
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
    values = asked.join(known, ["ticker", "item", "period_grain", "period_end"]).filter(valid).select("check_id", "value")
    scores = screen.select(
        "ticker",
        "as_of_date",
        F.explode(
            F.create_map(
                *[x for c in ("f_score", "f_score_signals_available") for x in (F.lit(c), F.col(c).cast("double"))]
            )
        ).alias("item", "value"),
    )
    asked = expected.filter("target = 'monthly_screen'")
    found = values.unionByName(asked.join(scores, ["ticker", "as_of_date", "item"]).select("check_id", "value"))
    found = found.groupBy("check_id").agg(F.max("value").alias("actual_value"), F.lit(True).alias("present"))
    joined = expected.join(found, "check_id", "left")
    present = F.coalesce("present", F.lit(False))
    problem = (
        F.when((F.col("expectation") == "absent") & present, "unexpected")
        .when((F.col("expectation") != "absent") & ~present, "missing")
        .when(
            (F.col("expectation") == "equals") & ~F.col("expected_value").eqNullSafe(F.col("actual_value")), "mismatch"
        )
    )
    return joined.withColumn("problem", problem).drop("present").filter("problem is not null")
