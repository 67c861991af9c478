"""Read directories of WARC archives into DataFrames, and write pages to archives with payload deduplication.

Tasks stream the files through pyarrow, so the directory can be on a shared mount, HDFS or an object store.
"""

import io
import itertools
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pagetide.llm.batches import SLICE_BYTES, iter_slices
from pagetide.llm.columns import sanitize_text
from pagetide.llm.warc.records import (
    PAGE_ID_FIELD,
    encode_base32,
    encode_record,
    read_records,
)
from pagetide.operators.skew import salted_join
from pagetide.sources import folders

RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, refers_to_record string, date string, url string, "
    "page_id long, http_headers string, payload binary, payload_bytes long, payload_digest string, error string"
)

_SUFFIX = ".warc.gz"
_BUFFER_BYTES = 2**20
_RECORD_OVERHEAD_BYTES = 2**10
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Non-alphanumeric characters that are not percent-encoded in a URI.
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def read_archives(
    spark: SparkSession, folder: str, with_payload: bool = True
) -> DataFrame:
    """Read the ``*.warc.gz`` files under ``folder`` into one ``RECORD_SCHEMA`` row per record.

    Spark assigns files to tasks by size, and each file is read sequentially. Block and payload digests are verified.
    ``error`` is null for a valid record, and ``bad_block_digest`` or ``bad_payload_digest`` on a digest mismatch. A
    corrupt byte range yields an otherwise empty row with ``bad_gzip``, ``bad_header``, ``bad_length`` or ``truncated``.
    Revisit records have no payload; see :func:`resolve_revisits`.
    """
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD_SCHEMA)
            if with_payload or field.name != "payload"
        ]
    )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_schema = to_arrow_schema(
                schema, prefers_large_types=batch[0].type == pa.large_string()
            )
            for uri in batch[0].to_pylist():
                for records in _read_in_slices(uri):
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter=f"*{_SUFFIX}", recursiveFileLookup=True
    )
    return (
        reader.load(folder).select("_metadata.file_path").mapInArrow(read_files, schema)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit to its original response to fill in ``payload_bytes`` and ``refers_to`` (the response's page id).

    Both stay null unless the response exists, is valid and has the same digest. ``records`` is scanned several times,
    so it should be materialized.
    """
    join_keys = ["refers_to_record", "payload_digest"]
    records = records.drop("refers_to", "original")
    responses = records.where(
        (F.col("record_type") == "response") & F.col("error").isNull()
    )
    originals = responses.groupBy(
        F.col("record_id").alias(join_keys[0]), join_keys[1]
    ).agg(F.max(F.struct("page_id", "payload_bytes")).alias("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    resolved = salted_join(
        records.where(is_revisit), originals, join_keys, "left"
    ).withColumns(
        {
            "payload_bytes": F.col("original.payload_bytes"),
            "refers_to": F.col("original.page_id"),
        }
    )
    return records.where(~is_revisit).unionByName(
        resolved.drop("original"), allowMissingColumns=True
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a directory with no existing archives.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as
    a response and the rest as revisits of it. Null ids sort first, ties are broken by URL, and exact duplicate rows
    produce identical records. Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Other
    columns are ignored. Each task writes one temporary file and renames it on completion, so task retries are safe.
    """
    spark = pages.sparkSession
    if any(name.endswith(_SUFFIX) for name in folders.list_names(spark, folder)):
        raise FileExistsError(f"{folder} already holds archives.")
    folders.make_folder(spark, folder)
    uri = folders.as_uri(spark, folder)
    written_at = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    url = F.coalesce(F.make_valid_utf8("url"), F.lit("about:blank")).alias("url")
    page = F.struct(F.col("page_id").cast("long").alias("page_id"), url).alias("page")
    payload = sanitize_text("html").cast("binary")
    hashed_pages = pages.select(
        page, payload.alias("payload"), F.unhex(F.sha1(payload)).alias("digest")
    )
    originals = hashed_pages.groupBy("digest").agg(F.max("page").alias("original"))
    is_revisit = (F.col("page") != F.col("original")) & (
        F.length("payload") >= min_revisit_bytes
    )
    records = salted_join(hashed_pages, originals, ["digest"]).select(
        "page",
        "digest",
        F.length("payload").alias("length"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            fs, path = FileSystem.from_uri(uri)
            temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as archive:
                for batch in itertools.chain([first_batch], batches):
                    for batch_slice in iter_slices(
                        batch, batch["length"].to_numpy(), SLICE_BYTES
                    ):
                        archive.writelines(
                            _encode_page_record(written_at, **row)
                            for row in batch_slice.to_pylist()
                        )
            fs.move(
                temp_path, f"{path}/part-{TaskContext.get().partitionId():06d}{_SUFFIX}"
            )
        yield from ()

    records.mapInArrow(write_partition, "nothing int").write.format("noop").mode(
        "append"
    ).save()
    folders.make_empty_file(spark, folders.join_path(folder, "_SUCCESS"))


def _read_in_slices(uri: str) -> Iterator[list[dict]]:
    fs, path = FileSystem.from_uri(uri)
    with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as archive:
        records, buffered_bytes = [], 0
        for record in read_records(archive):
            records.append({"file": uri, **record})
            buffered_bytes += (
                record.get("payload_bytes") or 0
            ) + _RECORD_OVERHEAD_BYTES
            if buffered_bytes >= SLICE_BYTES:
                yield records
                records, buffered_bytes = [], 0
        yield records


def _encode_page_record(
    date: str,
    page: dict,
    digest: bytes,
    length: int,
    original: dict | None,
    payload: bytes,
) -> bytes:
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"], _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{encode_base32(digest)}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_FIELD: page["page_id"],
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(date, original, digest),
            "WARC-Refers-To-Target-URI": quote(original["url"], _URI_PUNCTUATION),
            "WARC-Refers-To-Date": date,
        }
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n"
    return encode_record(fields, http_headers.encode() + payload)


def _record_id(date: str, page: dict, digest: bytes) -> str:
    """Return a deterministic record id, so a task writing a revisit can derive the id of the original response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join([date, str(page['page_id']), digest.hex(), page['url']])).urn}>"
