"""Text and array column expressions that use only built-in Spark functions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"\x20\x09-\x0D"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per lambda invocation."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build a nested or large literal from one JSON string instead of sending it to Spark element by element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD. All operators read text this way."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def words_of(text: Column) -> Column:
    """Split text on ASCII whitespace into non-empty words."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of a numeric array, such as a running sum or maximum.

    ``combine`` must have zero as its identity. Each pass doubles the stride, so n elements take O(n log n) steps.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return evaluate_once(
        values,
        lambda v: F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(v) + 1).cast("int")), v, scan_step
        ),
    )
