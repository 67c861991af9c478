"""Reports on pages created per domain in the last six hours.

Rolling reports look back from the minute of the request, so their first and last hours are
partial. Whole-hour reports look back from the top of the hour. All reports count rows of
``created_pages``, so a page recorded with two creation times is counted twice.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide import defaults
from pagetide.functions.periods import REPORT_SPAN, Period
from pagetide.functions.times import (
    HOUR,
    format_hour,
    to_utc_date,
    format_date_hour,
    truncate_to_hour,
    parse_time,
)
from pagetide.operators.ordered import collect_sorted_list
from pagetide.schemas import DATE, STRING, struct_of
from pagetide.sources import folders
from pagetide.sources.data_folder import load_table
from pagetide.sources.journal import new_edition
from pagetide.sources.parquet import create_empty_df

_DOCUMENT_SCHEMA = struct_of(value=STRING, report=STRING, day=DATE)


def count_pages_per_hour(
    created_pages: DataFrame, *extra_group_columns: str
) -> DataFrame:
    """Compute ``number_of_pages`` grouped by ``hour_start``, ``domain`` and ``extra_group_columns``."""
    grouped = created_pages.groupBy(
        truncate_to_hour("created_at").alias("hour_start"),
        "domain",
        *extra_group_columns,
    )
    return grouped.agg(F.count("*").alias("number_of_pages"))


def matches_creator_type(creators: str) -> Column:
    """Return the filter condition for ``non_bots``, ``bots`` or ``all``. A null bot flag matches only ``all``."""
    conditions = {
        "non_bots": ~F.col("user_is_bot"),
        "bots": F.col("user_is_bot"),
        "all": F.lit(True),
    }
    if creators not in conditions:
        raise ValueError(
            f"The creators must be one of {', '.join(conditions)}, not {creators!r}."
        )
    return conditions[creators]


def build_domain_report(counts: DataFrame) -> DataFrame:
    """Format counts per hour and domain with the time labels of the rolling report."""
    return counts.select(
        format_date_hour("hour_start").alias("time_start"),
        format_date_hour(F.col("hour_start") + HOUR).alias("time_end"),
        "domain",
        "number_of_pages",
    )


def build_bot_report(counts: DataFrame) -> DataFrame:
    """Build the bot report from hourly counts grouped by bot flag.

    Each row covers one hour, but clients of this report expect ``time_end`` to be a full report span after
    ``time_start``.
    """
    return counts.filter(F.col("user_is_bot")).select(
        format_date_hour("hour_start").alias("time_start"),
        format_date_hour(F.col("hour_start") + REPORT_SPAN).alias("time_end"),
        "domain",
        F.col("number_of_pages").alias("created_by_bots"),
    )


def build_whole_hour_report(counts: DataFrame) -> DataFrame:
    """Roll up hourly counts, optionally split by bot flag, to one row per hour with domain totals in ``statistics``."""
    totals = counts.groupBy("hour_start", "domain").agg(
        F.sum("number_of_pages").alias("number_of_pages")
    )
    time_labels = {
        "time_start": format_hour("hour_start"),
        "time_end": format_hour(F.col("hour_start") + HOUR),
    }
    return _nest_statistics(totals.withColumns(time_labels), "number_of_pages")


def nest_domain_report(report: DataFrame) -> DataFrame:
    """Return one row per hour, with ``statistics`` as an array of ``{domain: count}`` maps."""
    return key_statistics_by_domain(_nest_statistics(report, "number_of_pages"))


def key_statistics_by_domain(nested_report: DataFrame) -> DataFrame:
    """Convert each ``{domain, number_of_pages}`` struct in ``statistics`` to a ``{domain: count}`` map."""
    entries = F.transform(
        "statistics",
        lambda entry: F.create_map(entry["domain"], entry["number_of_pages"]),
    )
    return nested_report.withColumn("statistics", entries)


def nest_bot_report(report: DataFrame) -> DataFrame:
    """Return one row per period, with ``statistics`` as an array of ``{domain, created_by_bots}`` structs."""
    return _nest_statistics(report, "created_by_bots")


def to_json_response(nested_report: DataFrame) -> DataFrame:
    """Serialize each nested row to the client-facing ``response_json``, keeping ``time_start`` as a column."""
    document = F.to_json(F.struct("time_start", "time_end", "statistics"))
    return nested_report.select("time_start", document.alias("response_json"))


def hourly_domain_counts(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
    aligned: bool = False,
    creators: str = "non_bots",
) -> DataFrame:
    """Count pages created per hour and domain in a request's report window.

    ``aligned`` aligns the window to hour boundaries. ``creators`` is ``non_bots`` (default), ``bots`` or ``all``.
    """
    recent_pages = _load_pages_in_period(
        spark, data_dir, Period.look_back(request_time, clock_offset_hours, aligned)
    )
    return build_domain_report(
        count_pages_per_hour(recent_pages.filter(matches_creator_type(creators)))
    )


def hourly_domain_response(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
    aligned: bool = False,
    creators: str = "non_bots",
) -> DataFrame:
    """Return the domain report (non-bots by default) as one JSON response entry per hour, in ascending order."""
    report = hourly_domain_counts(
        spark, data_dir, request_time, clock_offset_hours, aligned, creators
    )
    return to_json_response(nest_domain_report(report)).orderBy("time_start")


def hourly_bot_counts(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
) -> DataFrame:
    """Count pages created by bots per hour and domain in a request's report window."""
    recent_pages = _load_pages_in_period(
        spark, data_dir, Period.look_back(request_time, clock_offset_hours)
    )
    return build_bot_report(count_pages_per_hour(recent_pages, "user_is_bot"))


def hourly_bot_response(
    spark: SparkSession,
    data_dir: str,
    request_time: datetime = defaults.REQUEST_TIME,
    clock_offset_hours: float = defaults.CLOCK_OFFSET_HOURS,
) -> DataFrame:
    """Return the bot report as one JSON response entry per hour, in ascending order."""
    report = hourly_bot_counts(spark, data_dir, request_time, clock_offset_hours)
    return to_json_response(nest_bot_report(report)).orderBy("time_start")


def whole_hour_domain_counts(
    spark: SparkSession, data_dir: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Count pages from all creators per domain for each of six whole hours, nested by hour."""
    return build_whole_hour_report(
        count_pages_per_hour(
            _load_pages_in_period(spark, data_dir, Period.whole_hours_back(now))
        )
    )


def whole_hour_domain_response(
    spark: SparkSession, data_dir: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Return the whole-hour report as one JSON response entry per hour, with ``{domain: count}`` items."""
    return to_json_response(
        key_statistics_by_domain(whole_hour_domain_counts(spark, data_dir, now))
    )


def whole_window_bot_counts(
    spark: SparkSession, data_dir: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Count pages created by bots per domain over a single window of six whole hours."""
    period = Period.whole_hours_back(now)
    counts = (
        _load_pages_in_period(spark, data_dir, period)
        .filter(F.col("user_is_bot"))
        .groupBy("domain")
        .count()
    )
    return counts.select(
        F.lit(f"{period.start:%H:00}").alias("time_start"),
        F.lit(f"{period.end:%H:00}").alias("time_end"),
        "domain",
        F.col("count").alias("created_by_bots"),
    )


def whole_window_bot_response(
    spark: SparkSession, data_dir: str, now: datetime = defaults.NOW
) -> DataFrame:
    """Return the six-hour bot report as one JSON document, or no rows if no bot was active."""
    return to_json_response(
        nest_bot_report(whole_window_bot_counts(spark, data_dir, now))
    )


def write_response_documents(created_pages: DataFrame, target: str) -> None:
    """Write all hourly bot and non-bot entries to a new folder as JSON Lines, partitioned by report and day."""
    counts = folders.materialize(
        count_pages_per_hour(created_pages, "user_is_bot"), "hourly-counts"
    )
    non_bot_report = build_domain_report(
        counts.filter(matches_creator_type("non_bots"))
    )
    non_bot_responses = to_json_response(nest_domain_report(non_bot_report)).withColumn(
        "report", F.lit("non_bots")
    )
    bot_responses = to_json_response(
        nest_bot_report(build_bot_report(counts))
    ).withColumn("report", F.lit("bots"))
    day = to_utc_date(parse_time(F.col("time_start"))).alias("day")
    documents = non_bot_responses.unionByName(bot_responses).select(
        "response_json", "report", day
    )
    documents.repartition("report", "day").write.partitionBy("report", "day").text(
        target
    )


def read_response_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the response documents with their ``report`` and ``hour_start``."""
    # The text source discovers the two partition columns only if partition directories exist.
    has_documents = any(
        name.startswith("report=") for name in folders.list_names(spark, path)
    )
    documents = (
        spark.read.schema(_DOCUMENT_SCHEMA).text(path)
        if has_documents
        else create_empty_df(spark, _DOCUMENT_SCHEMA)
    )
    hour_start = parse_time(F.get_json_object("value", "$.time_start"))
    return documents.select(
        "report", hour_start.alias("hour_start"), F.col("value").alias("response_json")
    )


def hourly_response_documents(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Precompute both hourly reports' JSON entries for every hour in the data, as a new edition under ``target``."""
    with new_edition(
        spark, target or folders.create_scratch_folder(spark, "responses")
    ) as output_dir:
        write_response_documents(
            load_table(spark, data_dir, "created_pages"), output_dir
        )
    return read_response_documents(spark, output_dir)


def _load_pages_in_period(
    spark: SparkSession, data_dir: str, period: Period
) -> DataFrame:
    return period.select(load_table(spark, data_dir, "created_pages"))


def _nest_statistics(report: DataFrame, count_column: str) -> DataFrame:
    """Collect each period's counts into a ``statistics`` array, whose size is bounded by the number of domains."""
    statistics = collect_sorted_list(F.struct("domain", count_column), ["domain"])
    return report.groupBy("time_start", "time_end").agg(statistics.alias("statistics"))
