"""MXN to USD exchange rates: an as-of lookup over a daily series with gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tianguis import profile


def published_rates(fx: DataFrame) -> DataFrame:
    """One rate per date: null rates ignored, the largest of several kept."""
    return (fx.filter(F.col("rate").isNotNull())
            .groupBy("asOfDate").agg(F.max("rate").alias("rate")))


def asof_fx(fx: DataFrame, default_rate: float | None = None,
            lookback_days: int = profile.FX_LOOKBACK_DAYS) -> DataFrame:
    """For every day from the first rate date to the last plus ``lookback_days + 1``:
    the latest published rate at most ``lookback_days`` back, else the default,
    else an error row.

    Each published rate is spread over the days it may serve and the newest
    one wins per day.  The calendar grows with the number of days, never with
    the data, so it stays small enough to broadcast wherever it is joined.
    """
    rates = published_rates(fx)
    served = rates.select(
        F.explode(F.sequence(F.col("asOfDate"), F.date_add(F.col("asOfDate"), lookback_days))).alias("day"),
        F.struct(F.col("asOfDate").alias("rate_date"), "rate").alias("r"))
    best = served.groupBy("day").agg(F.max_by("r", "r.rate_date").alias("r"))
    bounds = fx.agg(F.min("asOfDate").alias("lo"), F.max("asOfDate").alias("hi"))
    days = bounds.select(F.explode(F.sequence(
        "lo", F.date_add("hi", lookback_days + 1))).alias("day"))
    default = F.lit(default_rate).cast("double")
    out = days.join(F.broadcast(best), "day", "left")
    return out.select(
        "day",
        F.coalesce(F.col("r.rate"), default).alias("rate"),
        F.col("r.rate_date").alias("rate_date"),
        F.when(F.col("r").isNotNull(), F.lit("published"))
         .when(default.isNotNull(), F.lit("default"))
         .otherwise(F.lit("error")).alias("source"))


def rate_on(fx: DataFrame, day: str, default_rate: float | None = None,
            lookback_days: int = profile.FX_LOOKBACK_DAYS) -> DataFrame:
    """One row ``(fx_key, rate, rate_date)`` with the rate that serves ``day``.

    The row fails the job at execution time when neither a published rate nor a
    default exists.  Callers read its single value once and use it as a literal.
    """
    d = F.to_date(F.lit(day))
    rates = published_rates(fx).filter(
        (F.col("asOfDate") <= d) & (F.col("asOfDate") >= F.date_sub(d, lookback_days)))
    best = rates.agg(F.max_by(F.struct(F.col("asOfDate").alias("rate_date"), "rate"), "asOfDate").alias("r"))
    default = F.lit(default_rate).cast("double")
    rate = F.coalesce(F.col("r.rate"), default)
    return best.select(
        F.lit(1).alias("fx_key"),
        F.when(rate.isNull(), F.raise_error(F.lit(f"no exchange rate serves {day}")).cast("double"))
         .otherwise(rate).alias("rate"),
        F.when(F.col("r.rate").isNotNull(), F.col("r.rate_date")).alias("rate_date"))
