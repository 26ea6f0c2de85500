"""Forecast daily active users per environment as a recent level times weekly seasonality.

Most environments have too little data to estimate their own seasonality, so each estimate is
shrunk towards the site-wide one. The level is a deseasonalized mean. Both are fitted on the full
history with exponentially decaying weights. The fit uses only sums over daily counts, so any
number of environments can be fitted at once.
"""

from dataclasses import asdict, dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    datediff,
    explode,
    floor,
    get,
    lit,
    pmod,
    sequence,
    when,
    zeroifnull,
)

from envtally.analytics.environments import count_daily_users
from envtally.counters import log_counters
from envtally.files.scratch import materialize
from envtally.period import Period, start_of_day
from envtally.sources.usage_tables import UsageTables

RECENT_DAYS = 28
LEVEL_HALF_LIFE_DAYS = 7
PATTERN_HALF_LIFE_WEEKS = 6
# Visits per weekday at which an environment's seasonality has the same weight as the site's.
SITE_PATTERN_WEIGHT = 30

_WEEKDAYS = range(7)


@dataclass(frozen=True)
class SquaredErrors:
    """Squared errors summed over all forecasts. The baseline is the mean of the last 28 days."""

    model_error: float
    baseline_error: float


def forecast_users(
    tables: UsageTables, start: date, days: int = 14
) -> tuple[DataFrame, SquaredErrors]:
    """Forecast ``days`` days from ``start`` for environments active in the preceding 28 days.

    Sessions on or after ``start`` are read only to report actual counts alongside the forecasts.
    """
    period = Period.before(start_of_day(start + timedelta(days=days)))
    offset = col("offset")
    daily_counts = materialize(
        count_daily_users(tables.sessions(period)).select(
            "env_name", datediff("day", lit(start)).alias("offset"), "users"
        )
    )
    forecasts = (
        _fit_seasonal_model(daily_counts.filter(offset < 0))
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .join(daily_counts, ["env_name", "offset"], "left")
        .select(
            "env_name",
            date_add(lit(start), offset).alias("day"),
            zeroifnull("users").alias("actual_users"),
            (col("level") * get("pattern", offset % 7)).alias("forecast_users"),
            "baseline",
        )
    )
    residuals = (
        col(name) - col("actual_users") for name in ("forecast_users", "baseline")
    )
    errors = SquaredErrors(
        *forecasts.agg(*(zeroifnull(F.sum(r * r)) for r in residuals)).first()
    )
    log_counters("forecast_users", **asdict(errors))
    return forecasts.drop("baseline"), errors


def _fit_seasonal_model(history: DataFrame) -> DataFrame:
    """Fit ``level``, ``pattern`` and ``baseline`` per environment. Weekday 0 is the start day."""
    offset, users = col("offset"), col("users")
    decayed_users = users * F.pow(
        lit(2), (floor(offset / 7) + 1) / PATTERN_HALF_LIFE_WEEKS
    )
    # Round so that the result does not depend on floating-point summation order across tasks.
    weekday_totals = [
        F.round(F.sum(when(pmod(offset, 7) == day, decayed_users).otherwise(0)), 6)
        for day in _WEEKDAYS
    ]
    min_offset, *site_totals = (
        value or 0 for value in history.agg(F.min(offset), *weekday_totals).first()
    )
    seasonal_factors = [
        (
            weekday_totals[day]
            + SITE_PATTERN_WEIGHT * 7 * (site_totals[day] + 1) / (sum(site_totals) + 7)
        )
        / (sum(weekday_totals) / 7 + SITE_PATTERN_WEIGHT)
        for day in _WEEKDAYS
    ]
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_DAYS)
    weekday_weights = [
        sum(decay**-o for o in range(day - 7, min_offset - 1, -7)) for day in _WEEKDAYS
    ]
    exposure = sum(col("pattern")[day] * weekday_weights[day] for day in _WEEKDAYS)
    return (
        history.groupBy("env_name")
        .agg(
            array(*seasonal_factors).alias("pattern"),
            F.sum(users * F.pow(lit(decay), -offset)).alias("weighted_users"),
            (F.sum(when(offset >= -RECENT_DAYS, users)) / RECENT_DAYS).alias(
                "baseline"
            ),
        )
        .filter(col("baseline").isNotNull())
        .withColumn("level", F.round(col("weighted_users") / exposure, 6))
    )
