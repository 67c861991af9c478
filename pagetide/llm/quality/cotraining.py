"""Semi-supervised quality classifier based on co-training (Blum and Mitchell, 1998).

Starting from a few seed labels, one classifier is trained on document content and another on metadata. In each round
both score the unlabelled corpus, and each one's most confident predictions become pseudo-labels for the other.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.batches import map_slices
from pagetide.llm.columns import complex_literal
from pagetide.llm.linear import LinearModel, fit_calibration, fit_linear, logistic
from pagetide.llm.quality.views import (
    content_margin,
    content_matrix,
    content_view,
    metadata_matrix,
    metadata_view,
)
from pagetide.llm.tables import sample_per_class
from pagetide.sources.folders import materialize

THRESHOLD = 0.5

_MATRIX_BUILDERS = {"content": content_matrix, "metadata": metadata_matrix}
_SEED_LABEL_SOURCE = "given"
_FOLDS = 3
_EXAMPLE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "content": pa.binary(),
        "metadata": pa.list_(pa.int32()),
        "label": pa.int32(),
        "teacher": pa.string(),
    }
)


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training hyperparameters. The first three cap the examples collected to the driver (400 bytes each)."""

    labelled_per_class: int = 2000
    rounds: int = 3
    # Maximum number of pseudo-labels per class that each view adds in a round.
    picks_per_class: int = 100
    min_confidence: float = 0.9
    # Sample weight of a pseudo-label relative to a seed label.
    pseudo_label_weight: float = 0.25
    content_penalty: float = 0.1
    metadata_penalty: float = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Per-view models that predict calibrated log odds of good quality, plus the prior log odds.

    If the training labels do not cover both classes, ``views`` is empty and every non-blank document scores 1.
    """

    views: dict[str, LinearModel]
    prior: float = 0.0
    # Number of documents pseudo-labelled during training.
    pseudo_labels: int = 0

    def judge(self, lang: Column, source: Column, text: Column) -> Column:
        """Return a struct of ``score``, ``content_score`` and ``metadata_score``, each in [0, 1] (higher is better).

        The views are combined as independent evidence. Null or blank text has ``score`` 0. A null language or
        source is treated as its own category.
        """
        margins = {}
        if self.views:
            margins["content"] = content_margin(text, self.views["content"])
            margins["metadata"] = _margin(
                "metadata", self.views["metadata"], metadata_view(lang, source, text)
            )
        return self._scores(margins, _has_words(text))

    def judge_stored(self) -> Column:
        """Return the :meth:`judge` struct for the output of :func:`materialize_views`, without rereading the text."""
        margins = {
            view: _margin(view, model, F.col(view))
            for view, model in self.views.items()
        }
        return self._scores(margins, F.col("has_words"))

    def _scores(self, margins: dict[str, Column], has_words: Column) -> Column:
        content, metadata = (
            margins.get(view, F.lit(math.inf)) for view in ("content", "metadata")
        )
        combined = F.when(has_words, content + metadata - self.prior).otherwise(
            -math.inf
        )
        log_odds = {
            "score": combined,
            "content_score": content,
            "metadata_score": metadata,
        }
        return F.struct(
            *[
                F.round(1 / (1 + F.exp(-value)), 9).alias(name)
                for name, value in log_odds.items()
            ]
        )


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows that score at least ``THRESHOLD``, preserving all columns and duplicates. Requires no shuffle."""
    return docs.filter(
        model.judge(F.col("lang"), F.col("source"), F.col("text"))["score"] >= THRESHOLD
    )


def score_documents(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Train on a corpus and score it, scanning the text only once.

    Returns ``doc_id`` and the three scores from :meth:`QualityModel.judge` for every input row, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    features = materialize_views(docs)
    return features.select(
        "doc_id",
        F.inline(F.array(co_train_from_views(features, labels, config).judge_stored())),
    )


def materialize_views(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id`` and all model inputs (both feature views and ``has_words``) to scratch storage."""
    text = F.col("text")
    features = docs.select(
        "doc_id",
        content_view(text).alias("content"),
        metadata_view(F.col("lang"), F.col("source"), text).alias("metadata"),
        _has_words(text).alias("has_words"),
    )
    return materialize(features, "views")


def co_train(
    docs: DataFrame, labels: DataFrame, config: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on ``labels`` (``doc_id``, ``label`` 1 for good) and the unlabelled ``docs``, reading each text once."""
    return co_train_from_views(materialize_views(docs), labels, config)


def co_train_from_views(
    features: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train on the output of :func:`materialize_views`. Each round scans all rows, and examples are deduplicated."""
    pool = features.withColumn("key", F.xxhash64(*_MATRIX_BUILDERS))
    examples = _collect_examples(
        sample_per_class(pool, labels, config.labelled_per_class).withColumn(
            "teacher", F.lit(_SEED_LABEL_SOURCE)
        )
    )
    if pc.count_distinct(examples["label"]).as_py() < 2:
        return QualityModel({})
    seed_count = len(examples)

    for _ in range(config.rounds):
        labelled_keys = features.sparkSession.range(1).select(
            F.explode(complex_literal(examples["key"].to_pylist(), "array<long>"))
        )
        unlabelled = pool.join(
            F.broadcast(labelled_keys.toDF("key")), "key", "left_anti"
        )
        candidates = [
            _select_pseudo_labels(
                unlabelled, view, _fit_view(view, examples, config), config
            )
            for view in _MATRIX_BUILDERS
        ]
        pseudo_labelled = _collect_examples(reduce(DataFrame.union, candidates))
        if not len(pseudo_labelled):
            break
        examples = pa.concat_tables([examples, pseudo_labelled])

    positive_rate = (
        labels.filter(F.col("label").isin(0, 1)).agg(F.avg("label")).first()[0]
    )
    view_models = {
        view: _fit_calibrated_view(view, examples, positive_rate, config)
        for view in _MATRIX_BUILDERS
    }
    return QualityModel(
        view_models,
        math.log(positive_rate / (1 - positive_rate)),
        len(examples) - seed_count,
    )


def _has_words(text: Column) -> Column:
    return text.rlike(r"\S")


def _margin(view: str, model: LinearModel, features: Column) -> Column:
    if view == "content":
        return map_slices(
            features,
            lambda views: pa.array(model.margins(content_matrix(views))),
            "double",
            2**20,
        )
    weights = complex_literal(model.weights.tolist(), "array<double>")
    return F.aggregate(
        features, F.lit(model.bias), lambda acc, bucket: acc + weights[bucket]
    )


def _select_pseudo_labels(
    unlabelled: DataFrame, view: str, model: LinearModel, config: CoTrainingConfig
) -> DataFrame:
    """Pseudo-label the documents that one view predicts most confidently for each class."""
    scored = unlabelled.withColumn("margin", _margin(view, model, F.col(view)))
    min_margin = math.log(config.min_confidence / (1 - config.min_confidence))

    def select_for_class(label: int) -> DataFrame:
        confidence = F.col("margin") * (1 if label else -1)
        top = (
            scored.orderBy(confidence.desc(), "key")
            .limit(config.picks_per_class)
            .filter(confidence >= min_margin)
        )
        return top.withColumns({"label": F.lit(label), "teacher": F.lit(view)})

    return select_for_class(0).union(select_for_class(1))


def _collect_examples(examples: DataFrame) -> pa.Table:
    """Collect a bounded set of examples to the driver, deduplicated by key and in deterministic order."""
    table = examples.select(*_EXAMPLE_SCHEMA.names).toArrow().cast(_EXAMPLE_SCHEMA)
    table = table.sort_by([(name, "ascending") for name in ("key", "teacher", "label")])
    return table.take(np.unique(table["key"].to_numpy(), return_index=True)[1])


def _fit_view(view: str, examples: pa.Table, config: CoTrainingConfig) -> LinearModel:
    """Fit one view on the seed labels and the other view's pseudo-labels, using balanced class weights."""
    train_set = examples.filter(pc.field("teacher") != view)
    labels = train_set["label"].to_numpy()
    is_seed = pc.equal(train_set["teacher"], _SEED_LABEL_SOURCE).to_numpy()
    # Cap the total weight of each class's pseudo-labels so that they never outweigh its seed labels.
    seed_to_pseudo_ratio = np.bincount(labels, is_seed) / np.maximum(
        np.bincount(labels, ~is_seed), 1
    )
    weights = np.where(
        is_seed,
        1,
        config.pseudo_label_weight * np.minimum(seed_to_pseudo_ratio, 1)[labels],
    )
    weights *= weights.sum() / (2 * np.maximum(np.bincount(labels, weights), 1)[labels])
    penalty = config.content_penalty if view == "content" else config.metadata_penalty
    return fit_linear(
        _MATRIX_BUILDERS[view](train_set[view].combine_chunks()),
        labels,
        weights,
        logistic,
        penalty,
    )


def _fit_calibrated_view(
    view: str, examples: pa.Table, positive_rate: float, config: CoTrainingConfig
) -> LinearModel:
    """Fit one view and calibrate it to log odds using out-of-fold margins on the seed labels."""
    seed_examples = examples.filter(pc.field("teacher") == _SEED_LABEL_SOURCE).sort_by(
        "label"
    )
    pseudo_labelled = examples.filter(pc.field("teacher") != _SEED_LABEL_SOURCE)
    features = _MATRIX_BUILDERS[view](seed_examples[view].combine_chunks())
    labels = seed_examples["label"].to_numpy()
    margins = np.zeros(len(seed_examples))
    for fold in range(_FOLDS):
        held_out = np.arange(len(seed_examples)) % _FOLDS == fold
        if len(set(labels[~held_out])) == 2:
            train_set = pa.concat_tables(
                [seed_examples.filter(~held_out), pseudo_labelled]
            )
            margins[held_out] = _fit_view(view, train_set, config).margins(
                features[held_out]
            )
    prior_weights = np.where(
        labels == 1,
        positive_rate / labels.mean(),
        (1 - positive_rate) / (1 - labels.mean()),
    )
    slope, intercept = fit_calibration(margins, labels, prior_weights)
    if slope <= 0:
        # Fall back to the prior if the view performs no better than chance.
        slope = 0.0
        intercept = math.log(positive_rate / (1 - positive_rate))
    model = _fit_view(view, examples, config)
    return LinearModel(slope * model.weights, slope * model.bias + intercept)
