"""Unsupervised quality rules that reject documents whose statistics are outliers for their language and source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetide.llm.columns import WHITE_SPACE, evaluate_once, sanitize_text, words_of
from pagetide.llm.quality.robust import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from pagetide.operators.skew import salted_join
from pagetide.sources.folders import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Extracts overlapping n-grams from space-joined words: capture one window in a lookahead, then advance one word.
_WINDOW_PATTERN = rf"\G(?=((?:[^ ]++ ){{{REPEAT_WINDOW - 1}}}[^ ]++))[^ ]++ "
# Maps each feature expression to its standard deviation floor, which applies even when the feature is constant. Log
# and square-root transforms make sizes and ratios approximately normal.
_COORDINATES = {
    "ln(n_words)": 0.5,
    "ln(word_chars / n_words)": 0.05,
    "sqrt(n_symbols / word_chars)": 0.03,
    "sqrt(n_dup_lines / n_lines)": 0.15,
    "sqrt(n_repeat_words / n_words)": 0.15,
}


def text_statistics(text: Column) -> Column:
    """Return a struct of counts over the full text. All counts are 0 for null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (non-blank lines),
    ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words`` (words covered by a repeated 8-gram).
    """

    def build_counts(text: Column, words: Column, lines: Column) -> Column:
        windows = F.regexp_extract_all(
            F.array_join(words, " "), F.lit(_WINDOW_PATTERN), 1
        )
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": evaluate_once(windows, _count_words_in_repeats),
        }
        return F.struct(
            *[count.cast("long").alias(name) for name, count in counts.items()]
        )

    def compute_statistics(text: Column) -> Column:
        lines = F.filter(
            F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]")
        )
        return evaluate_once(
            words_of(text),
            lambda words: evaluate_once(
                lines, lambda lines: build_counts(text, words, lines)
            ),
        )

    return evaluate_once(sanitize_text(text), compute_statistics)


def apply_quality_rules(
    docs: DataFrame, coverage: float = 0.99999, min_cohort: int = 50
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` for each row of ``docs``.

    A document fails the base rules if it is too short (including null or empty) or too repetitive. The rest are
    compared with a robust estimate for their language and source, and kept if their Mahalanobis ``distance`` is within
    the ``coverage`` quantile for normally distributed data.

    A source with fewer than ``min_cohort`` such documents in a language falls back to the language-level estimate. If
    that cohort is also too small, the distance is null and the document is kept. A null language or source is treated
    as its own category, rows are not deduplicated, and other columns are ignored.
    """
    stats = docs.select(
        "doc_id", "lang", "source", F.inline(F.array(text_statistics(F.col("text"))))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    features = materialize(stats, "statistics").withColumns(
        {
            "base_failed": failed,
            "point": F.when(~failed, F.array(*map(F.expr, _COORDINATES))),
            "own": F.to_json(
                F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
            ),
            "wider": F.to_json(F.array(F.col("lang").cast("string"))),
        }
    )
    points = features.filter(~failed).select(
        "point", F.explode(F.array("own", "wider")).alias("cohort")
    )
    estimates = fit_robust_covariance(points, list(_COORDINATES.values())).filter(
        F.col("members") >= min_cohort
    )

    n_dims, distances = len(_COORDINATES), []
    for level in ("own", "wider"):
        column_names = level, f"{level}_centre", f"{level}_precision"
        level_estimates = estimates.select("cohort", "centre", "precision").toDF(
            *column_names
        )
        features = salted_join(features, level_estimates, [level], "left")
        distances.append(squared_mahalanobis_distance(n_dims, *column_names[1:]))
    scored = features.withColumn("distance", F.sqrt(F.coalesce(*distances)))
    is_inlier = F.coalesce(
        F.col("distance") <= chi_square_quantile(coverage, n_dims) ** 0.5, F.lit(True)
    )
    return scored.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        (~failed & is_inlier).alias("kept"),
        "distance",
    )


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated n-gram windows.

    Sorting makes duplicate windows adjacent. They are then summed in text order, counting overlapping words once.
    """

    def find_duplicate_starts(ordered: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window["text"] == F.get(ordered, i - 1)["text"]) | (
                window["text"] == F.get(ordered, i + 1)["text"]
            )

        return F.sort_array(F.filter(ordered, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, increment: acc + increment)

    sorted_windows = F.sort_array(
        F.transform(
            windows,
            lambda text, start: F.struct(text.alias("text"), start.alias("start")),
        )
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        evaluate_once(
            evaluate_once(sorted_windows, find_duplicate_starts), count_covered_words
        )
    )
