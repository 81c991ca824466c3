"""Debtor-registry transforms: twelve-month window, features and the bureau score.

A registry snapshot holds about two years of periods in one document.  The
window, its worst grade, bad months and lender count are computed inside the
row with higher-order functions, so no shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.normalize import is_empty, lenient_long, period_month, utc_instant

SNAP = ("object_id", "client_key", "platform", "generation")

# Base score by worst grade in the window (1 best .. 6 worst); any other grade scores 0.
GRADE_BASE = {1: 1.00, 2: 0.85, 3: 0.55, 4: 0.25}
MONTHS_BAD_COEF = 0.08
MIN_PENALTY = 0.5


def _with_window(accepted_bcra: DataFrame) -> DataFrame:
    """Adds ``latest`` (greatest periodo text), ``periods`` and ``entries`` (lender grades in the window)."""
    periods = F.filter(F.col("doc.historicas.periodos"), lambda p: p.isNotNull())
    latest = F.array_max(F.transform(F.filter(periods, lambda p: ~is_empty(p["periodo"])), lambda p: p["periodo"]))
    out = accepted_bcra.withColumn("periods", F.coalesce(periods, F.array())).withColumn("latest", latest)
    hi = period_month(F.col("latest"))
    lo = F.add_months(hi, -11)

    def in_window(p):
        m = period_month(p["periodo"])
        return (F.length(p["periodo"]) == 6) & (m >= lo) & (m <= hi)

    window = F.filter("periods", in_window)
    entries = F.flatten(F.transform(window, lambda p: F.transform(
        F.filter(F.coalesce(p["entidades"], F.array()), lambda e: e.isNotNull()),
        lambda e: F.struct(
            period_month(p["periodo"]).alias("period"),
            p["periodo"].alias("periodo"),
            F.coalesce(e["entidad"], F.lit("")).alias("entidad"),
            lenient_long(e["situacion"]).alias("situacion"),
        ),
    )))
    return out.withColumn("window_periods", F.transform(window, lambda p: p["periodo"])).withColumn(
        "entries", entries
    )


def bureau_window(accepted_bcra: DataFrame) -> DataFrame:
    """Lender grades inside the twelve months ending at each snapshot's own latest period."""
    return _with_window(accepted_bcra).select(*SNAP, F.explode("entries").alias("e")).select(
        *SNAP, "e.period", "e.entidad", "e.situacion"
    )


def _features(w: DataFrame) -> DataFrame:
    graded = F.filter("entries", lambda e: e["situacion"] >= 1)
    worst = F.coalesce(F.array_max(F.transform(graded, lambda e: e["situacion"])), F.lit(1).cast("bigint"))
    bad = F.size(F.array_distinct(F.transform(F.filter("entries", lambda e: e["situacion"] >= 3),
                                              lambda e: e["periodo"])))
    lenders = F.size(F.array_distinct(F.transform(graded, lambda e: e["entidad"])))
    return w.select(
        *SNAP, "latest", "window_periods",
        worst.cast("bigint").alias("worst_situation_12m"),
        bad.cast("bigint").alias("months_bad_12m"),
        lenders.cast("bigint").alias("entity_count_12m"),
        utc_instant(F.col("doc.fetched_at")).alias("fetched_at"),
    )


def bureau_metrics(accepted_bcra: DataFrame) -> DataFrame:
    """Worst grade, bad months and distinct lenders of each snapshot that has periods."""
    f = _features(_with_window(accepted_bcra)).where(F.col("latest").isNotNull())
    return f.select(
        *SNAP, period_month(F.col("latest")).alias("as_of_month"), "fetched_at",
        "worst_situation_12m", "months_bad_12m", "entity_count_12m",
    )


def bureau_features(accepted_bcra: DataFrame) -> DataFrame:
    """Twelve-month features of every snapshot, including those without periods (NULL features)."""
    f = _features(_with_window(accepted_bcra))
    has = F.col("latest").isNotNull()
    return f.select(
        *SNAP,
        F.col("latest").alias("as_of_month"),
        F.when(has, F.col("worst_situation_12m")).alias("worst_situation_12m"),
        F.when(has, F.col("months_bad_12m")).alias("months_bad_12m"),
        F.when(has, F.col("entity_count_12m")).otherwise(F.lit(0).cast("bigint")).alias("entity_count_12m"),
        F.when(has, F.sort_array(F.array_distinct("window_periods")))
        .otherwise(F.array().cast("array<string>")).alias("periods_considered"),
    )


def bureau_score_columns(worst: Column, months_bad: Column) -> tuple[Column, Column]:
    """(bcra01, flags) from the worst grade and the number of bad months."""
    base = F.lit(0.0)
    for grade, value in sorted(GRADE_BASE.items(), reverse=True):
        base = F.when(worst == grade, F.lit(value)).otherwise(base)
    penalty = F.when(months_bad.isNull(), F.lit(1.0)).otherwise(
        F.greatest(F.lit(MIN_PENALTY), F.lit(1.0) - F.lit(MONTHS_BAD_COEF) * months_bad)
    )
    score = F.when(worst.isNotNull(), F.least(F.lit(1.0), F.greatest(F.lit(0.0), base * penalty)))
    flags = (
        F.when(worst.isNull(), F.array(F.lit("bcra_missing")))
        .when(worst >= 5, F.array(F.lit("bcra_critical")))
        .when((worst == 4) & F.coalesce(months_bad >= 3, F.lit(False)), F.array(F.lit("bcra_high_risk")))
        .otherwise(F.array().cast("array<string>"))
    )
    return score, flags


def bureau_score(features: DataFrame) -> DataFrame:
    """0..1 bureau score with risk flags for every bureau snapshot."""
    score, flags = bureau_score_columns(F.col("worst_situation_12m"), F.col("months_bad_12m"))
    return features.select(*SNAP, score.alias("bcra01"), flags.alias("flags"))


def lender_history(accepted_bcra: DataFrame) -> DataFrame:
    """The grade of every lender in every month of a client, from all its registry snapshots.

    Per month the newest snapshot that lists it decides alone, even when it lists no lender there. Periods that a
    snapshot repeats pool their lenders, and a lender's worst grade counts. Grades below 1 say nothing and are left out.
    """
    periods = accepted_bcra.select("client_key", "generation", F.explode("doc.historicas.periodos").alias("p")).select(
        "client_key", "generation", period_month(F.col("p.periodo")).alias("month"),
        F.filter(F.coalesce("p.entidades", F.array()), lambda e: e.isNotNull()).alias("lenders"))
    pooled = periods.where(F.col("month").isNotNull()).groupBy("client_key", "month", "generation").agg(F.flatten(F.collect_list("lenders")).alias("lenders"))
    newest = pooled.groupBy("client_key", "month").agg(F.max_by("lenders", "generation").alias("lenders"))
    grades = newest.select("client_key", "month", F.explode("lenders").alias("e")).groupBy(
        "client_key", F.coalesce("e.entidad", F.lit("")).alias("entidad"), "month").agg(F.max(lenient_long("e.situacion")).alias("grade"))
    return grades.where(F.col("grade") >= 1)


def listed_until(accepted_bcra: DataFrame) -> DataFrame:
    """The last month that a client's registry snapshots list, with or without lenders."""
    months = accepted_bcra.select("client_key", F.explode("doc.historicas.periodos").alias("p"))
    return months.groupBy("client_key").agg(F.max(period_month(F.col("p.periodo"))).alias("listed_until"))


def new_arrears(history: DataFrame, bad: int = 3) -> DataFrame:
    """The months in which a lender's grade turned bad, with the lender's month before, however long ago."""
    lender = Window.partitionBy("client_key", "entidad").orderBy("month")
    before = history.withColumn("previous_month", F.lag("month").over(lender)).withColumn("previous_grade", F.lag("grade").over(lender))
    return before.where((F.col("grade") >= bad) & (F.col("previous_grade") < bad))


def period_texts(bcra_objects: DataFrame) -> DataFrame:
    """Every distinct periodo text of registry snapshots that are JSON objects."""
    return (
        bcra_objects.select(F.explode("doc.historicas.periodos").alias("p"))
        .select(F.col("p.periodo").alias("periodo"))
        .where(F.col("periodo").isNotNull())
        .distinct()
    )
