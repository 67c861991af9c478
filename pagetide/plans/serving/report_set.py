"""Scheduled job that publishes a request's three six-hour reports together as JSON documents."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.periods import Period
from pagetide.functions.times import HOUR, as_utc, format_hour
from pagetide.operators.ordered import collect_sorted_list
from pagetide.plans.serving.hourly import (
    count_pages_per_hour,
    matches_creator_type,
    nest_bot_report,
    key_statistics_by_domain,
)
from pagetide.plans.serving.users import board_order, get_top_users_in_period
from pagetide.session import run_concurrently
from pagetide.sources.data_folder import load_table
from pagetide.sources.folders import join_path, materialize, create_scratch_folder
from pagetide.sources.journal import new_edition

REPORTS = ["domains", "bots", "top_users"]


def build_report_entries(
    created_pages: DataFrame,
    user_pages: DataFrame,
    period: Period,
    creators: str = "all",
) -> DataFrame:
    """Build one ``entry_json`` per ``report`` and ``entry_no``: at most seven hours, one bot window and 20 users."""
    recent_pages = period.select(created_pages)
    entry_fields = ["time_start", "time_end", "statistics"]

    domain_stats = collect_sorted_list(
        F.struct("domain", "number_of_pages"), ["domain"]
    ).alias("statistics")
    hourly_stats = (
        count_pages_per_hour(recent_pages.filter(matches_creator_type(creators)))
        .groupBy("hour_start")
        .agg(domain_stats)
    )
    time_labels = {
        "time_start": format_hour("hour_start"),
        "time_end": format_hour(F.col("hour_start") + HOUR),
    }
    domain_entries = _to_numbered_entries(
        "domains",
        key_statistics_by_domain(hourly_stats).withColumns(time_labels),
        entry_fields,
        [F.col("hour_start")],
    )

    bot_counts = (
        recent_pages.filter(matches_creator_type("bots"))
        .groupBy("domain")
        .agg(F.count("*").alias("created_by_bots"))
    )
    bot_entries = _to_numbered_entries(
        "bots",
        nest_bot_report(bot_counts.withColumns(_period_bound_columns(period))),
        entry_fields,
        [F.col("time_start")],
    )

    leaderboard = get_top_users_in_period(period, user_pages, defaults.LEADERBOARD_SIZE)
    return domain_entries.union(bot_entries).union(
        _to_numbered_entries(
            "top_users", leaderboard, leaderboard.columns, board_order()
        )
    )


def write_documents(entries: DataFrame, period: Period, output_dir: str) -> None:
    """Write each report as one JSON line under ``report=<name>``: an object for ``bots``, an array for the others."""
    concatenated_entries = F.array_join(
        collect_sorted_list(F.col("entry_json"), ["entry_no"]), ","
    ).alias("all")
    report_names = entries.sparkSession.range(1).select(
        F.explode(F.lit(REPORTS)).alias("report")
    )
    reports = report_names.join(
        entries.groupBy("report").agg(concatenated_entries), "report", "left"
    )
    bounds = [
        label.alias(name) for name, label in _period_bound_columns(period).items()
    ]
    empty_bot_document = F.to_json(F.struct(*bounds, F.array().alias("statistics")))
    json_array = F.concat_ws("", F.lit("["), "all", F.lit("]"))
    document = F.when(
        F.col("report") == "bots", F.coalesce("all", empty_bot_document)
    ).otherwise(json_array)
    reports.select(document, "report").write.partitionBy("report").text(output_dir)


def request_folder(
    target: str, now: datetime, aligned: bool, creators: str = "all"
) -> str:
    """Return the folder that stores a request's editions. ``now`` must already include the clock offset."""
    return join_path(
        target,
        f"{as_utc(now):%Y%m%dT%H%M%S.%f}Z-{'aligned' if aligned else 'exact'}-{creators}",
    )


def publish_report_set(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
    aligned: bool | None = None,
    creators: str = "all",
    target: str | None = None,
) -> DataFrame:
    """Publish a request's hourly, bot and top-user reports as JSON, and return their entries.

    The window is hour-aligned if ``aligned`` is true and exact if false; by default both sets are published.
    ``creators`` filters the hourly report to ``all``, ``non_bots`` or ``bots``. Each set of three documents is
    published atomically as the latest edition in its request's folder under ``target``. Other requests are unaffected.
    """
    target, now = (
        target or create_scratch_folder(spark, "reports"),
        request_time + clock_offset_hours * HOUR,
    )
    created_pages, user_pages = (
        load_table(spark, data_dir, name) for name in ("created_pages", "for_user")
    )

    def publish(is_aligned: bool) -> DataFrame:
        period = Period.look_back(now, aligned=is_aligned)
        entries = materialize(
            build_report_entries(created_pages, user_pages, period, creators),
            "report-entries",
        )
        with new_edition(
            spark, request_folder(target, now, is_aligned, creators)
        ) as output_dir:
            write_documents(entries, period, output_dir)
        return entries.select(F.lit(is_aligned).alias("aligned"), "*")

    alignment_modes = [True, False] if aligned is None else [aligned]
    return reduce(
        DataFrame.union,
        run_concurrently(spark, *[partial(publish, mode) for mode in alignment_modes]),
    )


def _to_numbered_entries(
    report_name: str, df: DataFrame, fields: list[str], order_by: list[Column]
) -> DataFrame:
    entry_no = F.row_number().over(Window.partitionBy("report").orderBy(*order_by))
    entry_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    report = df.withColumn("report", F.lit(report_name))
    return report.select(
        "report", entry_no.alias("entry_no"), entry_json.alias("entry_json")
    )


def _period_bound_columns(period: Period) -> dict[str, Column]:
    return {
        "time_start": F.lit(f"{period.start:%H:%M}"),
        "time_end": F.lit(f"{period.end:%H:%M}"),
    }
