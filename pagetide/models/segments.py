"""Behavioural segmentation of creators, from one-time visitors to cross-domain mass creators."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from pagetide.functions.times import truncate_to_hour
from pagetide.schemas import DOUBLE, INT, struct_of
from pagetide.sources.folders import materialize, create_scratch_folder
from pagetide.sources.page_events import load_events, deduplicate_events
from pagetide.sources.versioned import VersionedTable

_MODEL_SCHEMA = struct_of(
    means=ArrayType(DOUBLE),
    factors=ArrayType(DOUBLE),
    centres=ArrayType(ArrayType(DOUBLE)),
)
_NUM_RESTARTS = 8
_STDDEV_EPSILON = 1e-12


@dataclass(frozen=True)
class Segmentation:
    """Scaling parameters for the four creator features, and the cluster centres in the scaled space."""

    means: list[float]
    factors: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(cls, profiles: DataFrame, segments: int) -> "Segmentation":
        """Standardise every feature to mean 0 and variance 1, then run k-means.

        Most creators share one of a few profiles, so k-means runs on the distinct profiles, weighted by count.
        It is restarted with a different seed if a cluster ends up empty.
        """
        means, stddevs = profiles.agg(
            *[
                F.array(*map(agg_fn, _feature_columns()))
                for agg_fn in (F.avg, F.stddev_pop)
            ]
        ).first()
        if None in means:
            return cls([], [], [])
        factors = [
            1 / stddev if stddev > _STDDEV_EPSILON else 0.0 for stddev in stddevs
        ]
        points = materialize(
            profiles.groupBy(
                F.array(*_scale_features(means, factors)).alias("point")
            ).count(),
            "points",
        )
        sample_points = [row.point for row in points.limit(segments + 1).collect()]
        if len(sample_points) <= segments:
            return cls(means, factors, sorted(sample_points))

        examples = points.select(array_to_vector("point").alias("features"), "count")
        for seed in range(_NUM_RESTARTS):
            k_means = KMeans(
                k=segments,
                weightCol="count",
                seed=seed,
                initSteps=2 + seed,
                maxIter=50,
                tol=0.01,
            )
            model = k_means.fit(examples)
            if sum(size > 0 for size in model.summary.clusterSizes) == segments:
                break
        return cls(
            means, factors, sorted(centre.tolist() for centre in model.clusterCenters())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Segmentation":
        """Load the latest segmentation saved at ``path``."""
        return cls(**VersionedTable(spark, path, _MODEL_SCHEMA).read().first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the scaling parameters and cluster centres as a single-row table."""
        values = [
            F.lit(getattr(self, field.name)).cast(field.dataType).alias(field.name)
            for field in _MODEL_SCHEMA
        ]
        VersionedTable(spark, path, _MODEL_SCHEMA).replace(
            spark.range(1, numPartitions=1).select(values)
        )

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Assign each profile to the ``segment`` with the nearest centre, numbered by ascending page count."""
        if not self.centres:
            return profiles.withColumn("segment", F.lit(None).cast(INT))
        point = _scale_features(self.means, self.factors)
        distances = F.array(
            *[
                sum((x - c) ** 2 for x, c in zip(point, centre))
                for centre in self.centres
            ]
        )
        nearest = F.array_position("distances", F.array_min("distances")) - 1
        return profiles.withColumn("distances", distances).select(
            *profiles.columns, nearest.cast(INT).alias("segment")
        )


def build_creator_profiles(events: DataFrame) -> DataFrame:
    """Aggregate page count, distinct domains, distinct active hours and redirect share per user id."""
    valid_events = events.dropna(subset=["user_id", "domain", "created_at"])
    return (
        deduplicate_events(
            valid_events,
            "user_id",
            "domain",
            truncate_to_hour("created_at").alias("hour"),
            "page_is_redirect",
        )
        .groupBy("user_id", "domain", "hour")
        .agg(
            F.count("*").alias("pages"),
            F.count_if("page_is_redirect").alias("redirects"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("pages").alias("number_of_pages"),
            F.count_distinct("domain").alias("domain_count"),
            F.count_distinct("hour").alias("active_hours"),
            (F.sum("redirects") / F.sum("pages")).alias("redirect_share"),
        )
    )


def creator_segments(
    spark: SparkSession, data_dir: str, segments: int = 5, target: str | None = None
) -> DataFrame:
    """Cluster creators by behaviour, and save the segmentation so it can be applied to new users."""
    profiles = materialize(
        build_creator_profiles(load_events(spark, data_dir)), "creator-profiles"
    )
    segmentation = Segmentation.fit(profiles, segments)
    segmentation.save(spark, target or create_scratch_folder(spark, "segmentation"))
    return segmentation.assign(profiles)


def _feature_columns() -> list[Column]:
    return [
        F.log("number_of_pages"),
        F.log("domain_count"),
        F.log("active_hours"),
        F.col("redirect_share"),
    ]


def _scale_features(means: list[float], factors: list[float]) -> list[Column]:
    return [
        (feature - mean) * factor
        for feature, mean, factor in zip(_feature_columns(), means, factors)
    ]
