"""Trailing twelve months: the latest four quarters that follow each other without a gap.

Which quarters are known changes only where a knowledge window opens or closes.
So quarters are chained as windows, not per month-end, and a window is spread
over month-ends only as long as no later quarter has taken its place for good.

A company's metric has few quarters, so they are dealt by company and metric once
and chained inside one row; nothing moves after that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintage.config import DEFAULT_SETTINGS, Settings
from vintage.operators.quarters import flow_metrics
from vintage.operators.snapshots import month_ends_between

SERIES = ["cik", "metric"]
QUARTERS = 4


def known_quarters(fundamentals: DataFrame, concept_map: DataFrame) -> DataFrame:
    """Per period end of a series, ``windows``: the quarter that counts while it is known.

    Of several quarters with one end that are known together, the one that starts
    last counts, then the greatest value.  Windows ``[start, end)`` of one period
    end follow each other and don't overlap; the last may be open.
    """
    quarters = fundamentals.filter(
        (F.col("period_grain") == "quarter") & ~F.col("is_scale_error") & F.col("period_end").isNotNull()
    ).join(F.broadcast(flow_metrics(concept_map)), "metric", "left_semi")
    quarter = F.struct("period_start", "value", "ticker", F.col("is_derived").cast("int").alias("derived"))
    version = F.struct("valid_from", "valid_to", quarter.alias("quarter"))
    dealt = quarters.select(*SERIES, "period_end", version.alias("version")).repartition(*SERIES)
    by_end = dealt.groupBy(*SERIES, "period_end").agg(F.collect_list("version").alias("versions"))
    # What is known changes on these days only.
    days = F.array_sort(F.array_distinct(F.array_compact(F.concat("versions.valid_from", "versions.valid_to"))))

    def window(day: Column, place: Column) -> Column:
        known = F.filter(
            "versions", lambda v: (v["valid_from"] <= day) & (v["valid_to"].isNull() | (day < v["valid_to"]))
        )
        best = F.array_max(F.transform(known, lambda v: v["quarter"]))
        return F.struct(day.alias("start"), F.get("days", place + 1).alias("end"), best.alias("quarter"))

    windows = F.filter(F.transform("days", window), lambda w: w["quarter"].isNotNull())
    return by_end.withColumn("days", days).select(*SERIES, "period_end", windows.alias("windows")).filter(F.size("windows") > 0)


def replaced_from(quarters: DataFrame) -> DataFrame:
    """Adds ``replaced``: the day from which some later quarter of the series is always known, or null."""
    first, last = F.element_at("windows", 1)["start"], F.element_at("windows", -1)
    length = F.aggregate(
        "windows", F.lit(0), lambda days, w: days + F.coalesce(F.datediff(w["end"], w["start"]), F.lit(0))
    )
    # Closed windows that fill all days up to the open one leave no gap.
    lasting = F.when(length == F.datediff(last["start"], first), first).otherwise(last["start"])
    later = Window.partitionBy(*SERIES).orderBy(F.desc("period_end")).rowsBetween(Window.unboundedPreceding, -1)
    return quarters.withColumn("_lasting", F.when(last["end"].isNull(), lasting)).select(
        *quarters.columns, F.min("_lasting").over(later).alias("replaced")
    )


def chained(windows: Column, quarters: Column) -> Column:
    """Runs of four quarters while all four are known, each ending with one of ``windows``.

    ``quarters`` maps the period ends of the series to their windows.
    """
    runs = F.transform(
        windows, lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), w["quarter"].alias("run"))
    )

    def longer(run: Column) -> Column:
        """``run`` with each quarter that ends the day before it starts, while both are known."""
        before = F.coalesce(F.try_element_at(quarters, F.date_sub(run["run"]["period_start"], 1)), F.array())

        def together(w: Column) -> Column:
            first, rest = w["quarter"], run["run"]
            joined = F.struct(
                first["period_start"].alias("period_start"), (first["value"] + rest["value"]).alias("value"),
                F.greatest(first["ticker"], rest["ticker"]).alias("ticker"), (first["derived"] + rest["derived"]).alias("derived"),
            )
            return F.struct(
                F.greatest(run["start"], w["start"]).alias("start"), F.least(run["end"], w["end"]).alias("end"), joined.alias("run")
            )

        return F.filter(F.transform(before, together), lambda r: r["end"].isNull() | (r["start"] < r["end"]))

    for _ in range(QUARTERS - 1):
        runs = F.flatten(F.transform(runs, longer))
    return runs


def trailing_twelve_months(
    fundamentals: DataFrame, concept_map: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per company, metric and month-end: the sum of the latest four quarters known then.

    The run begins with the latest quarter known at the month-end, and each
    earlier one ends the day before the next one starts.  Where the latest four
    have a gap there is no row; an older run never stands in.  Amounts in USD
    over a period count, derived fourth quarters included and scale errors not.
    """
    series = replaced_from(known_quarters(fundamentals, concept_map)).groupBy(*SERIES).agg(
        F.collect_list(F.struct("period_end", "replaced", "windows")).alias("ends")
    )
    quarters = F.map_from_entries(F.transform("ends", lambda q: F.struct(q["period_end"], q["windows"])))
    # A quarter known without a whole run behind it still keeps older runs from counting.
    alone = "array<struct<start: date, end: date, run: struct<period_start: date, value: double, ticker: string, derived: int>>>"

    def runs(q: Column) -> Column:
        known = F.transform(q["windows"], lambda w: F.struct(w["start"].alias("start"), w["end"].alias("end"), F.lit(None).alias("run")))
        every = F.concat(chained(q["windows"], F.col("quarters")), known.cast(alone))
        return F.struct(q["period_end"].alias("period_end"), q["replaced"].alias("replaced"), every.alias("runs"))

    ends = series.withColumn("quarters", quarters).select(*SERIES, F.explode(F.transform("ends", runs)).alias("q"))
    windows = ends.select(*SERIES, "q.period_end", "q.replaced", F.inline("q.runs"))
    until = F.least(F.date_sub("end", 1), F.date_sub("replaced", 1), F.lit(settings.horizon))
    months = month_ends_between(F.greatest("start", F.lit(settings.first_screen_date)), until)
    latest = windows.select("*", F.explode(months).alias("as_of_date")).groupBy(*SERIES, "as_of_date").agg(
        F.max(F.struct("period_end", "run.period_start", "run.value", "run.ticker", "run.derived")).alias("run")
    )
    return latest.filter(F.col("run.period_start").isNotNull()).select(
        "cik", "run.ticker", "metric", "as_of_date", "run.period_start", "run.period_end", "run.value",
        F.col("run.derived").alias("derived_quarters"),
    )
