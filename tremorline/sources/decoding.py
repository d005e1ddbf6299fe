"""Decode a zipped feed file inside a task, since Spark has no reader for ZIP members.

Members are decompressed in chunks, so memory usage scales with the longest record rather than the file size.
"""

import codecs
import io
import lzma
import re
import struct
import zipfile
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain
from typing import NamedTuple

from tremorline.schemas import FEED_FIELDS

NOT_LANDED = "the file has not landed"
CHUNK_BYTES = 8 * 2**20

# This byte never occurs in valid UTF-8, so Arrow can split on it without creating a Python object per field.
FIELD_SEPARATOR = b"\xff"

# Matches one field: an optional quoted part, unquoted text, and the trailing delimiter or line ending.
_FIELD = re.compile(
    rb'(?:"((?:[^"]++|"")*+)"|(?!"))((?:[^\t\r\n]++|\r(?!\n))*+)(\t|\r?\n|\Z)'
)

# Exceptions raised by `zipfile` and its decompressors for corrupt, encrypted or unsupported archives.
_DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class DecodedArchive(NamedTuple):
    """The result of decoding an archive.

    `status` is 'absent', 'damaged', 'too_wide', 'empty' or 'ok'. `widths` maps field count to record count.
    """

    status: str
    error_text: str | None = None
    records: Iterable[bytes] = ()
    widths: Mapping[int, int] = {}


def split_records(text: bytes) -> list[bytes]:
    """Split tab-separated UTF-8 text into records, with fields unquoted and joined by `FIELD_SEPARATOR`.

    Quoted fields may contain tabs, line endings and doubled quotes. The `csv` module is unsuitable because it
    ends a record at a lone carriage return and accepts unclosed quotes. Lines without quotes are split in bulk.
    """
    records, bytes_consumed = _split_complete_records(text)
    if bytes_consumed < len(text):
        raise ValueError("the text ends inside a quoted field")
    return records


def _split_complete_records(text: bytes) -> tuple[list[bytes], int]:
    """Return the records before the first one with an unclosed quote, and the number of bytes consumed."""
    records, offset = [], 0
    while (quote_offset := text.find(b'"', offset)) >= 0:
        line_start = text.rfind(b"\n", 0, quote_offset) + 1
        records += _split_unquoted_records(text[offset:line_start])
        if (parsed := _parse_quoted_record(text, line_start)) is None:
            return records, line_start
        record, offset = parsed
        records.append(record)
    return records + _split_unquoted_records(text[offset:]), len(text)


def _split_unquoted_records(lines: bytes) -> list[bytes]:
    return [
        line
        for line in lines.replace(b"\t", FIELD_SEPARATOR)
        .replace(b"\r\n", b"\n")
        .split(b"\n")
        if line
    ]


def _parse_quoted_record(text: bytes, offset: int) -> tuple[bytes, int] | None:
    fields, terminator = [], b"\t"
    while terminator == b"\t":
        match = _FIELD.match(text, offset)
        if match is None:
            return None
        quoted, unquoted, terminator = match.groups(b"")
        fields.append(quoted.replace(b'""', b'"') + unquoted)
        offset = match.end()
    return FIELD_SEPARATOR.join(fields), offset


def _iter_record_chunks(content: bytes) -> Iterator[list[bytes]]:
    """Yield the records of an archive's first member in chunks of about `CHUNK_BYTES` bytes."""
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        if not archive.filelist:
            raise zipfile.BadZipFile("the archive has no member")
        with archive.open(archive.filelist[0]) as member:
            utf8_decoder, buffer = codecs.getincrementaldecoder("utf-8")(), b""
            while chunk := member.read(max(CHUNK_BYTES, len(buffer))):
                utf8_decoder.decode(chunk)
                buffer += chunk
                records, bytes_consumed = _split_complete_records(
                    buffer[: buffer.rfind(b"\n") + 1]
                )
                buffer = buffer[bytes_consumed:]
                yield records
    utf8_decoder.decode(b"", final=True)
    yield split_records(buffer)


def decode_archive(content: bytes | None) -> DecodedArchive:
    """Decode an archive's first member, validating it in full so that any error rejects the whole file.

    Members larger than one chunk are not buffered in memory. They are decompressed again as the records are read.
    """
    if content is None:
        return DecodedArchive("absent", NOT_LANDED)
    width_counts = Counter()
    buffered_records = []
    byte_count = 0
    try:
        for chunk in _iter_record_chunks(content):
            width_counts.update(record.count(FIELD_SEPARATOR) + 1 for record in chunk)
            byte_count += sum(map(len, chunk)) + len(chunk)
            buffered_records = (
                buffered_records + chunk if byte_count <= CHUNK_BYTES else []
            )
    except _DAMAGE as error:
        return DecodedArchive("damaged", f"{type(error).__name__}: {error}")
    records = (
        buffered_records
        if byte_count <= CHUNK_BYTES
        else chain.from_iterable(_iter_record_chunks(content))
    )
    if (max_width := max(width_counts, default=0)) > len(FEED_FIELDS):
        return DecodedArchive(
            "too_wide",
            f"a record has {max_width} fields, not {len(FEED_FIELDS)}",
            records,
            width_counts,
        )
    return DecodedArchive(
        "ok" if width_counts else "empty", None, records, width_counts
    )
