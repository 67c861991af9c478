"""Builders for small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.builders import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "score label key content fingerprint hash terms text_hash row rest rank salt count point own kept distance "
    "redacted spans ids part start length offset position turns page payload digest word"
).split()


def prose(seed: int, words: int = 120) -> str:
    """Generate deterministic sentences of synthetic words."""
    rng = random.Random(seed)
    syllables = "ba ke mi no ru sa te vi lo pe an ur".split()
    separators = [" "] * 20 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) + rng.choice(separators)
        for _ in range(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    " a  b \n c\u00a0 d \u2003 e\x85 \x1c f's 'll 12 ▁ g▁ \x00 [ x] <|endoftext|> <s>  ",
    "ÉTÉ İ ß 日本語のテキスト 😀 e\u0301 \ufeff\ufffd",
    "x" * 30_000,
    "a b c d e f g h i\n" * 3 + "\n \n \nend",
    "la " * 40,
    prose(1),
    prose(2, words=20_000),
]
EDGE_CASE_ROWS = [
    *[
        (n, text, [None, "en"][n % 2], [None, "web", "books"][n % 3], None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    (None, prose(3), "en", "web", 1),
    (None, None, None, None, None),
    (10, prose(1), None, "web", None),
    (10, prose(4), "en", "web", 0),
]


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, with a column for each conflicting name."""
    df = make_df(spark, StructType.fromDDL(schema), rows).coalesce(3)
    unsortable_col = F.create_map(F.lit("a"), F.lit(1))
    return df.withColumns(
        {
            name: unsortable_col
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def make_documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from rows matching ``DOCUMENT_SCHEMA``."""
    return table(spark, DOCUMENT_SCHEMA, rows)


def make_documents_from_texts(
    spark: SparkSession, texts: Iterable[str | None]
) -> DataFrame:
    """Build a documents DataFrame with a single language and source, and sequential IDs starting at 0."""
    return make_documents(
        spark, [(n, text, "en", "web", len(text or "")) for n, text in enumerate(texts)]
    )


def write_corpus(
    spark: SparkSession,
    corpus_dir: Path,
    rows: Iterable[tuple],
    labels: Iterable[tuple],
) -> str:
    """Write the documents and labels to ``corpus_dir`` as Parquet and return its path."""
    make_documents(spark, rows).write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)
