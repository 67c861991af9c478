"""Near-duplicate detection using SimHash over word shingles, pigeonring filtering and connected components."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.columns import sanitize_text
from pagetide.llm.simhash.bits import (
    TILE_SIDE,
    explode_shingles,
    build_comparison_tiles,
    aggregate_simhash,
)
from pagetide.llm.simhash.pigeonring import Pigeonring
from pagetide.operators.graphs import connected_components
from pagetide.operators.ordered import top_per_group
from pagetide.operators.skew import salted_join
from pagetide.sources.folders import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_DOCUMENT_KEY = ["doc_id", "text_hash"]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A fingerprint bit is 1 if it is set in over half the XXH64 hashes of the text's shingles, counting duplicates,
    after ASCII lowercasing. The result has ``doc_id``, ``text_hash``, ``fingerprint``, a ``component`` label unique
    to the group, and ``component_id``, the group's minimum id (null if all of its ids are null).

    Null texts and texts without words get fingerprint 0 and are grouped together. Rows with the same id and text
    are deduplicated; rows that share only an id are separate documents. Other columns are ignored.
    """
    lowercase_text = F.translate(
        sanitize_text("text"), string.ascii_uppercase, string.ascii_lowercase
    )
    shingles = explode_shingles(
        docs.select(*_document_key_columns(), lowercase_text.alias("text")),
        _DOCUMENT_KEY,
        shingle_words,
    )
    hashed = shingles.withColumn(
        "hash", F.when(F.col("shingle") != "", F.xxhash64("shingle"))
    )
    fingerprints = materialize(
        aggregate_simhash(hashed, _DOCUMENT_KEY, F.col("hash"), F.lit(1)),
        "fingerprints",
    )

    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    members = materialize(
        link_fingerprints(distinct_fingerprints, max_distance), "components"
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    component_lookup = salted_join(members, component_ids, ["component"])
    return salted_join(fingerprints, component_lookup, ["fingerprint"]).select(
        *_DOCUMENT_KEY, "fingerprint", "component", "component_id"
    )


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, tile_side: int = TILE_SIDE
) -> DataFrame:
    """Add a ``component`` label to rows that are unique by ``fingerprint``. The search has no false negatives."""
    ring = Pigeonring(max_distance)
    bucket_keys = F.array(
        *[F.col("fingerprint").bitwiseAND(mask) for mask in ring.key_masks()]
    )
    entries = distinct_fingerprints.select(
        "fingerprint", F.posexplode(bucket_keys)
    ).toDF("member", "table", "key")
    edges = build_comparison_tiles(entries, tile_side).mapInArrow(
        ring.spanning_links, "a long, b long"
    )
    labels = (
        connected_components(edges)
        .select("node", "component")
        .toDF("fingerprint", "component")
    )
    return distinct_fingerprints.join(labels, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep only the row with the smallest id (nulls last) in each near-duplicate group, preserving all columns.

    Ties are broken by row content, so the result does not depend on input order.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    min_id_docs = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    canonical_docs = min_id_docs.groupBy("component", "doc_id").agg(
        F.min("text_hash").alias("text_hash")
    )
    tie_breaker = F.to_json(F.struct("*").dropFields("text")).alias("rest")
    # A single non-null join key lets the join reuse the deduplication shuffle.
    join_key = F.concat_ws(":", *_DOCUMENT_KEY).alias("key")
    keyed = docs.select(
        *_document_key_columns(), tie_breaker, F.struct("*").alias("row")
    ).select(join_key, "rest", "row")
    deduplicated = top_per_group(keyed, ["key"], [F.col("rest")], 1)
    return deduplicated.join(
        canonical_docs.select(join_key), "key", "left_semi"
    ).select("row.*")


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.xxhash64(sanitize_text("text")).alias("text_hash")]
