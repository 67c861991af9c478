"""Next-day forecasts of page creations per domain and hour."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.periods import Period
from pagetide.functions.times import HOUR, to_utc_date, hour_of_day
from pagetide.models.features import hour_angle
from pagetide.plans.serving.hourly import count_pages_per_hour
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import materialize

# Number of active hours at which a domain's own daily seasonality has the same weight as the global one.
_SHRINKAGE_PRIOR_HOURS = 20


def forecast_day(hourly_counts: DataFrame, day: date) -> DataFrame:
    """Return ``forecast_pages`` for each hour of ``day`` and each domain that was active before it.

    The forecast blends a smooth daily seasonal curve with the domain's mean for that hour of the day. The
    means get weight only to the extent that their residuals from the curve exceed their day-to-day noise
    (James-Stein shrinkage). This captures a bot's fixed schedule without overfitting to a random burst.
    Means are taken over the days on which any domain has pages.
    """
    period = Period.of_day(day)
    history = hourly_counts.filter(F.col("hour_start") < period.start)
    num_days, *global_coefs = history.agg(
        F.count_distinct(to_utc_date("hour_start")), *_first_harmonic_coefficients()
    ).first()

    pages = F.col("number_of_pages")
    hour = hour_of_day("hour_start").alias("hour")
    hourly_stats = history.groupBy("domain", hour).agg(
        (F.sum(pages) / num_days).alias("mean"),
        (F.sum(pages**2) / num_days).alias("mean_square"),
    )
    seasonality = _fit_daily_seasonality(
        history, period, num_days, global_coefs
    ).select("*", hour)
    joined = seasonality.join(hourly_stats, ["domain", "hour"], "left").fillna(
        0.0, ["mean", "mean_square"]
    )

    domain_window = Window.partitionBy("domain")
    residual = F.col("mean") - F.col("wave")
    noise_variance = F.try_divide(
        F.sum(F.col("mean_square") - F.col("mean") ** 2).over(domain_window),
        F.lit(num_days - 1),
    )
    weight = _clip_to_zero(
        1 - F.try_divide(noise_variance, F.sum(residual**2).over(domain_window))
    )
    return joined.select(
        "domain",
        "hour_start",
        _clip_to_zero(F.col("wave") + weight * residual).alias("forecast_pages"),
    )


def forecast_hourly_pages(
    spark: SparkSession, data_dir: str, day: date = defaults.FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly creations per domain from earlier days, and return them with the actual counts."""
    counts = materialize(
        count_pages_per_hour(load_table(spark, data_dir, "created_pages")),
        "hourly-counts",
    )
    joined = forecast_day(counts, day).join(counts, ["domain", "hour_start"], "left")
    actual = F.coalesce("number_of_pages", F.lit(0)).alias("actual_pages")
    return joined.select("domain", "hour_start", "forecast_pages", actual)


def _fit_daily_seasonality(
    history: DataFrame, period: Period, num_days: int, global_coefs: list[float | None]
) -> DataFrame:
    """Fit a seasonal curve per domain: its mean hourly count, modulated by the first harmonic of its daily cycle.

    One harmonic captures a site's time zone. With little history, its coefficients shrink towards the global ones.
    """
    weight = F.count("*") / (F.count("*") + _SHRINKAGE_PRIOR_HOURS)
    cos, sin = [
        weight * coef + (1 - weight) * (prior or 0.0)
        for coef, prior in zip(_first_harmonic_coefficients(), global_coefs)
    ]
    level = F.sum("number_of_pages") / (24 * num_days)
    fitted = history.groupBy("domain").agg(
        level.alias("level"), cos.alias("cos"), sin.alias("sin")
    )

    angle = hour_angle("hour_start")
    harmonic = F.col("cos") * F.cos(angle) + F.col("sin") * F.sin(angle)
    # Cap the amplitude at 1 to keep the curve non-negative.
    seasonal_curve = F.col("level") * (
        1 + harmonic / F.greatest(F.hypot("cos", "sin"), F.lit(1.0))
    )
    hours = F.explode(
        F.sequence(F.lit(period.start), F.lit(period.end - HOUR), F.lit(HOUR))
    )
    return fitted.withColumn("hour_start", hours).select(
        "domain", "hour_start", seasonal_curve.alias("wave")
    )


def _first_harmonic_coefficients() -> list[Column]:
    pages = F.col("number_of_pages")
    angle = hour_angle("hour_start")
    return [
        2 * F.sum(pages * basis_fn(angle)) / F.sum(pages) for basis_fn in (F.cos, F.sin)
    ]


def _clip_to_zero(value: Column) -> Column:
    """Replace negative and null values with zero."""
    return F.greatest(value, F.lit(0.0))
