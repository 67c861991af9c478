"""Encode individual WARC records and read an archive's records sequentially (ISO 28500)."""

import base64
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping

PAGE_ID_FIELD = "Page-ID"

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_START = b"\x1f\x8b\x08"
_READ_BYTES = 2**14
_MAX_HEADER_BYTES = 2**24
# Maximum size of a single value in a Spark row.
_MAX_BLOCK_BYTES = 2**31 - 2**10
_BLANK_LINE = b"\r\n\r\n"
_DIGESTS = ("md5", "sha1", "sha256", "sha512")


class CorruptRecordError(Exception):
    """Raised when an archive contains a malformed or truncated record."""


def encode_base32(digest: bytes) -> str:
    """Encode a digest as Base32, the format used in WARC headers."""
    return base64.b32encode(digest).decode()


def encode_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Encode a record as a gzip member, adding the block digest and length and omitting fields set to None."""
    digest = f"sha1:{encode_base32(hashlib.sha1(block).digest())}"
    fields = {**fields, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    header = "\r\n".join(
        [
            "WARC/1.1",
            *[
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ],
        ]
    )
    return zlib.compress(
        b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE]), wbits=_GZIP
    )


def read_records(archive: io.BufferedReader) -> Iterator[dict]:
    """Yield each record with the ``offset`` of its gzip member, holding only one record in memory at a time.

    A corrupt byte range yields a single entry with an ``error``, and reading resumes at the next valid member.
    """
    is_recovering = False
    while archive.read(1):
        offset = archive.seek(-1, io.SEEK_CUR)
        member = io.BufferedReader(_GzipMemberReader(archive), _READ_BYTES)
        try:
            while member.peek(1):
                record = _read_record(member)
                # Read to the end of the member so that zlib verifies its checksum.
                member.peek(1)
                is_recovering = False
                yield {"offset": offset, **record}
        except (zlib.error, CorruptRecordError) as exc:
            if not is_recovering:
                yield {
                    "offset": offset,
                    "error": (
                        str(exc) if isinstance(exc, CorruptRecordError) else "bad_gzip"
                    ),
                }
            is_recovering = True
            _seek_member(archive, offset + 1)


class _GzipMemberReader(io.RawIOBase):
    """Stream that lazily decompresses the gzip member at the archive's current position."""

    def __init__(self, archive: io.BufferedReader):
        self._archive = archive
        self._inflater = zlib.decompressobj(_GZIP)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._archive.read1(
                _READ_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._archive.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not data:
                raise CorruptRecordError("truncated")
        buffer[: len(data)] = data
        return len(data)


def _seek_member(archive: io.BufferedReader, position: int) -> None:
    """Seek to the first gzip magic bytes at or after ``position``, or to EOF if there are none."""
    while True:
        archive.seek(position)
        data = archive.read(_READ_BYTES)
        if _GZIP_START in data:
            archive.seek(position + data.index(_GZIP_START))
            return
        if len(data) < _READ_BYTES:
            return
        position += len(data) - len(_GZIP_START) + 1


def _read_record(member: io.BufferedReader) -> dict:
    fields = _read_fields(member)
    length = _parse_int64(fields.get("content-length"))
    if length is None or not 0 <= length <= _MAX_BLOCK_BYTES:
        raise CorruptRecordError("bad_length")
    block = member.read(length)
    if member.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("bad_length")

    is_http = fields.get("content-type", "").startswith("application/http")
    http_headers, _, payload = (
        block.partition(_BLANK_LINE) if is_http else (None, None, block)
    )
    declared_digest = fields.get("warc-payload-digest")
    is_revisit = fields.get("warc-type") == "revisit"
    error = None
    if not _matches_digest(block, fields.get("warc-block-digest")):
        error = "bad_block_digest"
    elif not is_revisit and not _matches_digest(payload, declared_digest):
        error = "bad_payload_digest"
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_record": fields.get("warc-refers-to"),
        "date": fields.get("warc-date"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get(PAGE_ID_FIELD.lower())),
        "http_headers": http_headers.decode("latin-1") if is_http else None,
        "payload": None if is_revisit else payload,
        "payload_bytes": None if is_revisit else len(payload),
        "payload_digest": (
            declared_digest
            if is_revisit
            else f"sha1:{encode_base32(hashlib.sha1(payload).digest())}"
        ),
        "error": error,
    }


def _read_fields(member: io.BufferedReader) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. A line starting with a space or tab continues the previous one."""
    if not member.readline(16).startswith(b"WARC/"):
        raise CorruptRecordError("bad_header")
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := member.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] = f"{fields[name]} {text.strip()}".strip()
        elif ":" in text:
            name, value = text.split(":", 1)
            fields[name := name.strip().lower()] = value.strip()
        else:
            raise CorruptRecordError("bad_header")
    return fields


def _matches_digest(data: bytes, declared_digest: str | None) -> bool:
    """Check ``data`` against a Base32 or hex digest. A missing digest or an unsupported algorithm always passes."""
    algorithm, _, value = (declared_digest or "").partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGESTS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.lower() == digest.hex() or value.upper().rstrip("=") == encode_base32(
        digest
    ).rstrip("=")


def _parse_int64(text: str | None) -> int | None:
    try:
        number = int(text)
    except (TypeError, ValueError):
        return None
    return number if -(2**63) <= number < 2**63 else None
