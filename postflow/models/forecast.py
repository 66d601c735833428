"""Forecast weekly event volume per category."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    date_add,
    date_diff,
    explode,
    floor,
    inline,
    isnotnull,
    lead,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from postflow.functions.periods import utc_date
from postflow.operators.events import deduplicate_events
from postflow.workspace import materialize

LEVEL_WEEKS = 8
SEASON_WEEKS = 52
# The same week last year is smoothed by a moving average with this many weeks on either side.
SMOOTHING_WEEKS = 2
# Additive smoothing for the seasonal ratio, so noise in small counts is not read as seasonality.
PRIOR_EVENTS = 10


def forecast_volume(events: DataFrame, origin: date, weeks_ahead: int = 4) -> DataFrame:
    """Return the weekly ``forecast`` and actual ``n_events`` per category, starting at ``origin``.

    The forecast is the mean of the last ``LEVEL_WEEKS`` weeks plus a weighted seasonal adjustment
    from the same period last year. The weight is fitted by least squares over all categories and
    earlier weeks, and is near zero without seasonality or a year of history.
    Events on or after ``origin`` only affect ``n_events``.
    """
    if not 0 < weeks_ahead <= SEASON_WEEKS - SMOOTHING_WEEKS:
        raise ValueError(
            f"weeks_ahead must be from 1 to {SEASON_WEEKS - SMOOTHING_WEEKS}"
        )
    series = _build_weekly_series(events, origin, weeks_ahead)
    cases = materialize(_build_forecast_cases(series, weeks_ahead), "forecast-cases")

    slope = "try_divide(sum(swing * (n_events - level)), sum(swing * swing))"
    weight = (
        cases.where("week + ahead < 0")
        .selectExpr(f"least(greatest({slope}, 0D), 1D)")
        .scalar()
    )
    return cases.where("week = 0").select(
        "category",
        date_add(lit(origin), col("ahead") * 7).alias("week_start"),
        "n_events",
        (col("level") + weight * col("swing")).alias("forecast"),
    )


def _build_weekly_series(
    events: DataFrame, origin: date, weeks_ahead: int
) -> DataFrame:
    """Count events (``n``) for every ``week`` since a category's first; ``origin`` is week 0."""
    week = floor(date_diff(utc_date("ingested_at"), lit(origin)) / 7).alias("week")
    # The map has at most one entry per week, so it stays small. Missing weeks are zero-filled.
    counts_by_week = map_from_entries(collect_list(struct("week", "count")))
    return (
        deduplicate_events(
            events.where(isnotnull("category")), "category", "ingested_at"
        )
        .groupBy("category", week)
        .count()
        .groupBy("category")
        .agg(F.min("week").alias("first"), counts_by_week.alias("counts"))
        .where("first < 0")
        .withColumn("week", explode(sequence("first", lit(weeks_ahead - 1))))
        .withColumn("n", zeroifnull(try_element_at("counts", "week")))
        .selectExpr("category", "week", "week - first AS age", "n")
    )


def _build_forecast_cases(series: DataFrame, weeks_ahead: int) -> DataFrame:
    """Compute the level, seasonal adjustment (``swing``) and actual per origin week and horizon."""
    window = Window.partitionBy("category").orderBy("week")

    def rolling_mean(start: int, end: int) -> Column:
        return zeroifnull(F.sum("n").over(window.rowsBetween(start, end))) / (
            end - start + 1
        )

    def build_outcome(horizon: int) -> Column:
        offset = horizon - SEASON_WEEKS
        last_year = rolling_mean(
            offset - SMOOTHING_WEEKS, offset + SMOOTHING_WEEKS
        ).alias("last_year")
        actual = lead("n", horizon).over(window).alias("n_events")
        return struct(lit(horizon).alias("ahead"), last_year, actual)

    ratio = (col("last_year") + PRIOR_EVENTS) / (col("level_last_year") + PRIOR_EVENTS)
    has_last_year = col("age") > SEASON_WEEKS + LEVEL_WEEKS
    adjustment = when(has_last_year, col("level") * (ratio - 1)).otherwise(0)
    return (
        series.withColumns(
            {
                "level": rolling_mean(-LEVEL_WEEKS, -1),
                "level_last_year": rolling_mean(
                    -SEASON_WEEKS - LEVEL_WEEKS, -SEASON_WEEKS - 1
                ),
                "outcomes": array(*map(build_outcome, range(weeks_ahead))),
            }
        )
        .select("*", inline("outcomes"))
        .select(
            "category", "week", "ahead", "level", adjustment.alias("swing"), "n_events"
        )
    )
