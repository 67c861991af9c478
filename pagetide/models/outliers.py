"""A review queue of new pages for patrollers, ranked by outlier score within each domain."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pagetide.models.features import burst_slot, hour_angle, creator_key, safe_log1p
from pagetide.operators.ordered import add_window_columns
from pagetide.operators.skew import salted_join
from pagetide.sources.folders import materialize
from pagetide.sources.page_events import load_events, deduplicate_events

_ID_COLUMNS = ["event_id", "domain", "page_id", "page_title", "user_text", "created_at"]

# One-sided features are suspicious only when high; two-sided features when either high or low.
_ONE_SIDED_FEATURES = ["inexperience", "title_symbols"]
_TWO_SIDED_FEATURES = ["title_length", "page_size"]
_FEATURES = [*_ONE_SIDED_FEATURES, *_TWO_SIDED_FEATURES, "cos", "sin"]

# Each domain's baseline is smoothed with this many pseudo-observations from the global distribution.
_PRIOR_PAGES = 20
# Keeps a near-constant feature from turning a small difference into a huge score.
_MIN_STDDEV = 0.1


def score_creations(events: DataFrame) -> DataFrame:
    """Score every event with a non-null domain against that domain's baseline.

    Features are measured as z-scores within the domain, and a burst as the logarithm of its page count.
    ``score`` is the L2 norm of that vector, and ``main_reason`` names its largest component.
    Null features contribute zero.
    """
    features = materialize(_extract_features(events.dropna(subset="domain")), "signals")
    bursts = (
        features.dropna(subset="sitting")
        .groupBy("sitting")
        .count()
        .filter(F.col("count") > 1)
    )
    joined = salted_join(
        salted_join(features, _compute_domain_baselines(features), ["domain"]),
        bursts,
        ["sitting"],
        "left",
    )

    def z_score(name: str) -> Column:
        return (F.col(name) - F.col(f"{name}_mean")) / F.col(f"{name}_spread")

    # The mean (cos, sin) vector is long for a domain with a clear daily peak, and short otherwise.
    off_peak_score = -2 * (
        F.col("cos") * F.col("cos_mean") + F.col("sin") * F.col("sin_mean")
    )
    components = {
        **{name: z_score(name) for name in _ONE_SIDED_FEATURES},
        **{name: F.abs(z_score(name)) for name in _TWO_SIDED_FEATURES},
        "burst": F.log("count"),
        "odd_hour": off_peak_score,
    }
    scored = joined.select(
        *_ID_COLUMNS,
        *[
            F.greatest(expr, F.lit(0.0)).alias(name)
            for name, expr in components.items()
        ],
    )
    l2_norm = F.sqrt(sum(F.col(name) ** 2 for name in components))
    top_component = F.greatest(
        *[
            F.struct(F.col(name).alias("part"), F.lit(name).alias("name"))
            for name in components
        ]
    )
    return scored.select(
        *_ID_COLUMNS, l2_norm.alias("score"), top_component["name"].alias("main_reason")
    )


def suspicious_creation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each domain's new pages by an outlier score based on creator, timing, title and size."""
    scores = materialize(score_creations(load_events(spark, data_dir)), "scores")
    queue = add_window_columns(
        scores.withColumn("precedence", -F.col("score")),
        ["domain"],
        ["precedence", "event_id"],
    )
    return queue.select(
        *_ID_COLUMNS, "score", "main_reason", F.col("position").alias("queue_position")
    )


def _extract_features(events: DataFrame) -> DataFrame:
    """Return one row per event with its features and ``sitting``, a hash of its creator and ten-minute slot."""
    title = F.col("page_title")
    angle = hour_angle("created_at")
    edit_count = F.when(F.col("user_id").isNull(), 0).otherwise(
        F.col("user_edit_count")
    )
    # Declared bots are expected to work in bursts, and redirects are expected to be tiny.
    is_burst_candidate = (
        ~F.col("user_is_bot").eqNullSafe(True) & F.col("created_at").isNotNull()
    )
    has_content = ~F.col("page_is_redirect").eqNullSafe(True)
    feature_exprs = {
        "inexperience": -safe_log1p(edit_count),
        "title_symbols": F.try_divide(
            F.regexp_count(title, F.lit(r"[^\p{L}\p{M}\p{N}_]")), F.length(title)
        ),
        "title_length": safe_log1p(F.length(title)),
        "page_size": F.when(has_content, safe_log1p(F.col("rev_len"))),
        "cos": F.cos(angle),
        "sin": F.sin(angle),
    }
    burst_key = F.when(
        is_burst_candidate, F.xxhash64(creator_key(), burst_slot())
    ).alias("sitting")
    return deduplicate_events(
        events,
        *_ID_COLUMNS[1:],
        burst_key,
        *[expr.alias(name) for name, expr in feature_exprs.items()],
    )


def _compute_domain_baselines(features: DataFrame) -> DataFrame:
    """Compute each feature's mean and standard deviation per domain, shrunk towards global values for small domains."""
    power_sums = {
        f"{name}_{power}": F.sum(F.col(name) ** power)
        for name in _FEATURES
        for power in (0, 1, 2)
    }
    domain_sums = materialize(
        features.groupBy("domain").agg(
            *[expr.alias(name) for name, expr in power_sums.items()]
        ),
        "sums",
    )
    global_sums = domain_sums.agg(
        *[F.sum(name).alias(name) for name in power_sums]
    ).first()

    def smoothed_moment(name: str, power: int) -> Column:
        sum_col = f"{name}_{power}"
        count_col = f"{name}_0"
        prior = (
            _PRIOR_PAGES * global_sums[sum_col] / global_sums[count_col]
            if global_sums[count_col]
            else 0.0
        )
        return (F.col(sum_col) + prior) / (F.col(count_col) + _PRIOR_PAGES)

    def smoothed_stddev(name: str) -> Column:
        return F.sqrt(
            F.greatest(
                smoothed_moment(name, 2) - smoothed_moment(name, 1) ** 2,
                F.lit(_MIN_STDDEV**2),
            )
        )

    return domain_sums.select(
        "domain",
        *[smoothed_moment(name, 1).alias(f"{name}_mean") for name in _FEATURES],
        *[smoothed_stddev(name).alias(f"{name}_spread") for name in _FEATURES],
    )
