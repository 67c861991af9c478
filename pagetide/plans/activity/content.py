"""Page creation metrics by page type and account type, computed from the event archive."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetide.functions.times import DAY
from pagetide.operators.graphs import resolve_chains
from pagetide.operators.latest import latest_by_key
from pagetide.operators.skew import salted_join
from pagetide.sources.folders import materialize
from pagetide.sources.page_events import load_events, deduplicate_events

# Captures the text between the first "[[" and the next "]]".
_FIRST_LINK_PATTERN = r"(?s)\A(?>.*?\[\[)(.*?)\]\]"


def namespace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate new pages by domain, namespace and content model. Content bytes exclude redirects."""
    group_cols = ["domain", "page_namespace", "rev_content_model"]
    events = deduplicate_events(
        load_events(spark, data_dir),
        *group_cols,
        "page_is_redirect",
        "user_is_bot",
        "rev_len"
    )
    content_length = F.when(
        ~F.col("page_is_redirect").eqNullSafe(True), F.col("rev_len")
    )
    return events.groupBy(*group_cols).agg(
        F.count("*").alias("number_of_pages"),
        F.count_if("page_is_redirect").alias("redirects"),
        F.count_if("user_is_bot").alias("created_by_bots"),
        F.coalesce(F.sum(content_length), F.lit(0)).alias("content_bytes"),
        F.avg(content_length).alias("mean_content_bytes"),
    )


def user_group_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and creators by domain and user group.

    An event counts once in each of its creator's groups, or under null if there are none, so a domain's
    shares can sum to more than 1.
    """
    groups = F.array_distinct(F.array_compact("user_groups")).alias("groups")
    events = deduplicate_events(
        load_events(spark, data_dir).dropna(subset="domain"),
        "domain",
        "user_id",
        groups,
    )
    memberships = events.select(
        "domain", "user_id", F.posexplode_outer("groups").alias("place", "user_group")
    )
    activity = memberships.groupBy("domain", "user_group").agg(
        F.count("*").alias("number_of_pages"),
        F.count_distinct("user_id").alias("creators"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("listed_first"),
    )
    # Each event has exactly one first group, so summing those counts gives the total without a second scan.
    domain_pages = F.sum("listed_first").over(Window.partitionBy("domain"))
    return activity.withColumn(
        "domain_share", F.col("number_of_pages") / domain_pages
    ).drop("listed_first")


def account_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pages and creators by domain and account age at page creation."""
    age_micros = F.unix_micros("created_at") - F.unix_micros("user_registration_dt")
    micros_per_day = DAY // DAY.resolution
    age_band = (
        F.when(F.col("user_id").isNull(), "anonymous")
        .when(age_micros.isNull() | (age_micros < 0), "unknown")
        .when(age_micros < micros_per_day, "first_day")
        .when(age_micros < 30 * micros_per_day, "first_month")
        .when(age_micros < 365 * micros_per_day, "first_year")
        .otherwise("older")
    )
    events = load_events(spark, data_dir).dropna(subset="domain")
    return (
        deduplicate_events(events, "domain", age_band.alias("age_band"), "user_id")
        .groupBy("domain", "age_band")
        .agg(
            F.count("*").alias("number_of_pages"),
            F.count_distinct("user_id").alias("creators"),
        )
    )


def recreated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles recreated under a new page id, which inflate the page counts.

    Nearly all titles have a single id. A first pass over title hashes filters those out, so exact
    counts run only on the remaining candidates. Duplicate events do not affect the result.
    """
    events = load_events(spark, data_dir).dropna(
        subset=["domain", "page_title", "page_id", "created_at"]
    )
    events = events.select(
        F.xxhash64("domain", "page_title").alias("hash"),
        "domain",
        "page_title",
        "page_id",
        "user_text",
        "created_at",
    )
    candidate_hashes = (
        events.groupBy("hash")
        .agg((F.min("page_id") < F.max("page_id")).alias("is_reused"))
        .filter("is_reused")
    )
    return (
        salted_join(events, candidate_hashes, ["hash"])
        .groupBy("domain", "page_title")
        .agg(
            F.count_distinct("page_id").alias("page_ids"),
            F.count_distinct("user_text").alias("creators"),
            F.min("created_at").alias("first_created_at"),
            F.max("created_at").alias("last_created_at"),
            F.max(F.struct("created_at", "page_id"))["page_id"].alias("latest_page_id"),
        )
        .filter(F.col("page_ids") > 1)
    )


def redirect_final_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each redirect to its final target and classify it as ``resolved``, ``dead_end`` or ``loop``.

    Uses the latest event for each title. Redirect targets are parsed from the revision comment, where
    they appear as ``[[Some title]]``.
    """
    link = F.get(F.regexp_extract_all("rev_comment", F.lit(_FIRST_LINK_PATTERN)), 0)
    is_redirect = F.col("page_is_redirect").eqNullSafe(True)
    events = load_events(spark, data_dir).dropna(subset=["domain", "page_title"])
    events = events.select(
        "domain",
        F.col("page_title").alias("node"),
        "created_at",
        "event_id",
        is_redirect.alias("is_redirect"),
        F.when(is_redirect, F.translate(link, " ", "_")).alias("target"),
    )
    pages = latest_by_key(events, ["node", "domain"], ["created_at", "event_id"]).drop(
        "created_at", "event_id"
    )

    chains = resolve_chains(
        _extract_redirect_links(materialize(pages, "titles")), ["domain"]
    )
    is_resolved = F.col("is_final") & F.col("target").isNotNull()
    return chains.select(
        "domain",
        F.col("node").alias("page_title"),
        F.when(is_resolved, "resolved")
        .when(F.col("is_final"), "dead_end")
        .otherwise("loop")
        .alias("outcome"),
        F.when(is_resolved, F.col("target")).alias("final_title"),
        F.when(is_resolved, F.col("hops")).cast("int").alias("hops"),
    )


def _extract_redirect_links(pages: DataFrame) -> DataFrame:
    """Return each redirect's target (null if not found), marked final unless it is also a redirect."""
    redirects = pages.filter("is_redirect").select("domain", "node", "target")
    targets = pages.select(
        "domain", F.col("node").alias("target"), F.col("is_redirect").alias("leads_on")
    )
    return salted_join(redirects, targets, ["target", "domain"], "left").select(
        "domain",
        "node",
        F.when(F.col("leads_on").isNotNull(), F.col("target")).alias("target"),
        (~F.col("leads_on").eqNullSafe(True)).alias("is_final"),
    )
