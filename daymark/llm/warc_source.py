"""Spark data source for web archives (WARC 1.0 and 1.1), uncompressed or with one gzip member per record.

Column names are header names in snake_case: ``warc_type``, ``warc_target_uri``, ``content_length`` and so on,
including custom headers. String and integer columns are supported. The columns ``file``, ``offset``,
``http_head`` and ``payload`` are not headers. A record's headers are parsed first, and its content block is read
only if they match the pushed-down predicates and the schema includes ``http_head`` or ``payload``.
"""

import io
import operator
import re
import struct
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import datasource as api
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegralType, StringType, StructType

from daymark.llm.batches import SLICE_BYTES, Batches
from daymark.llm.storage import resolve_filesystem

DEFAULT_SCHEMA = """
    warc_type string, warc_record_id string, warc_date string, warc_target_uri string, warc_payload_digest string,
    warc_refers_to string, content_type string, content_length long, file string, offset long, http_head string,
    payload binary"""

_BLOCK_COLUMNS = {"http_head", "payload"}
_LOCATION_COLUMNS = {"file", "offset"}
_HEADER_ACRONYMS = {"warc", "id", "uri", "ip"}
# Gzip header with an "sl" extra field for the member's compressed and uncompressed sizes, so readers can skip it.
_GZIP_HEADER_PREFIX = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff\x0c\0sl\x08\0"
_GZIP_HEAD_BYTES, _GZIP_TAIL_BYTES = 24, 8
_HEADER_READ_BYTES = 1024
_BLOCK_READ_BYTES = 1 << 20
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")

_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, options: value in options,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}


class _ArchiveStream:
    """Byte stream over an archive that decompresses on demand."""

    def __init__(self, file: io.BufferedReader) -> None:
        self._file = file
        self._is_gzip = file.peek(2).startswith(_GZIP_HEADER_PREFIX[:2])
        self._pending, self._inflater = b"", None
        self._member_start = self._member_end = self._member_left = 0

    def _more(self, size: int) -> bytes:
        if not self._is_gzip:
            return self._file.read(size)
        while True:
            if self._inflater is None:
                self._member_start = self._file.tell()
                if not (raw := self._file.read(_GZIP_HEAD_BYTES)):
                    return b""
                has_lengths = (
                    len(raw) == _GZIP_HEAD_BYTES
                    and raw[3] & 4
                    and raw[12:16] == _GZIP_HEADER_PREFIX[12:]
                )
                length, self._member_left = (
                    struct.unpack("<II", raw[16:]) if has_lengths else (0, 0)
                )
                self._member_end, self._inflater = (
                    self._member_start + length,
                    zlib.decompressobj(31),
                )
            else:
                raw = self._inflater.unconsumed_tail or self._file.read(
                    max(size, _HEADER_READ_BYTES)
                )
            decompressed = self._inflater.decompress(raw, size)
            self._member_left -= len(decompressed)
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
                self._inflater = None
            elif not (raw or decompressed):
                raise EOFError("a gzip member is cut off")
            if decompressed:
                return decompressed

    def next_head(self) -> tuple[int, bytes] | None:
        """Return the next record's offset and raw headers, or ``None`` at end of file."""
        self._pending = self._pending.lstrip(b"\r\n")
        while not self._pending:
            if not (chunk := self._more(_HEADER_READ_BYTES)):
                return None
            self._pending = chunk.lstrip(b"\r\n")
        offset = (
            self._member_start
            if self._is_gzip
            else self._file.tell() - len(self._pending)
        )
        while True:
            if not b"WARC/".startswith(self._pending[:5]):
                raise ValueError(f"no record starts at byte {offset}")
            if separator := _BLANK_LINE.search(self._pending):
                raw_headers, self._pending = (
                    self._pending[: separator.start()],
                    self._pending[separator.end() :],
                )
                return offset, raw_headers
            if not (chunk := self._more(max(len(self._pending), _HEADER_READ_BYTES))):
                raise EOFError("the headers of a record are cut off")
            self._pending += chunk

    def chunks(self, size: int) -> Iterator[bytes]:
        """Yield the next ``size`` bytes in chunks."""
        while size:
            if not (
                available := self._pending
                or self._more(min(size + _HEADER_READ_BYTES, _BLOCK_READ_BYTES))
            ):
                raise EOFError("a record is cut off")
            chunk, self._pending = available[:size], available[size:]
            size -= len(chunk)
            yield chunk

    def skip(self, size: int) -> None:
        """Skip a content block by seeking if its end offset is known, otherwise by reading and discarding it."""
        remaining = size - len(self._pending)
        if remaining > 0 and not self._is_gzip:
            self._seek(self._file.tell() + remaining)
        elif (
            remaining > 0
            and self._inflater
            and self._member_left == remaining + len(b"\r\n\r\n")
        ):
            self._seek(self._member_end)
        else:
            sum(map(len, self.chunks(size)))

    def _seek(self, position: int) -> None:
        self._pending, self._inflater = b"", None
        self._file.seek(position - 1)
        if not self._file.read(1):
            raise EOFError("a record is cut off")


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    lines = re.sub(r"\r?\n[ \t]+", " ", raw_headers.decode(errors="replace")).split(
        "\n"
    )[1:]
    fields = (line.partition(":") for line in lines)
    return {
        name.strip().lower().replace("-", "_"): value.strip(" \t\r")
        for name, _, value in fields
    }


def _parse_block(block: bytes, content_type: str | None) -> dict:
    if not (content_type or "").lower().startswith("application/http"):
        return {"http_head": None, "payload": block}
    http_head, *payload = _BLANK_LINE.split(block, 1)
    return {
        "http_head": http_head.decode(errors="replace"),
        "payload": b"".join(payload),
    }


def _compile_predicate(
    condition: api.Filter, expected: bool = True
) -> tuple[tuple[str, ...], Callable] | None:
    """Compile a Spark filter to a (column path, predicate) pair, or return ``None`` if it is unsupported.

    The predicate checks whether the filter evaluates to ``expected`` for a value. A SQL null result never matches.
    """
    if isinstance(condition, api.Not):
        return _compile_predicate(condition.child, not expected)
    if isinstance(condition, api.IsNull | api.IsNotNull):
        expect_null = isinstance(condition, api.IsNull) == expected
        return condition.attribute, lambda value: (value is None) == expect_null
    if isinstance(condition, api.EqualNullSafe):
        return condition.attribute, lambda value: (value == condition.value) == expected
    compare = _COMPARISONS.get(type(condition))
    if (
        compare is None
        or condition.value is None
        or isinstance(condition, api.In)
        and None in condition.value
    ):
        return None
    return (
        condition.attribute,
        lambda value: value is not None and compare(value, condition.value) == expected,
    )


class WarcReader(api.DataSourceReader):
    """Reads one archive or all archives under a directory. A corrupt archive raises an error with its path."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self._uri = options["path"]
        self._schema = to_arrow_schema(schema)
        self._partition_bytes = int(options.get("partitionBytes", 128 << 20))
        self._integers = [
            field.name for field in schema if isinstance(field.dataType, IntegralType)
        ]
        string_columns = [
            field.name for field in schema if field.dataType == StringType()
        ]
        self._testable = {
            (name,) for name in {*string_columns, *self._integers} - _BLOCK_COLUMNS
        }
        self._tests: list[tuple[tuple[str, ...], Callable]] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        """Push down supported filters on header and location columns, and yield the rest for Spark to evaluate."""
        for condition in filters:
            if (compiled := _compile_predicate(condition)) and tuple(
                compiled[0]
            ) in self._testable:
                self._tests.append(compiled)
            else:
                yield condition

    def partitions(self) -> list[api.InputPartition]:
        """Bin-pack whole files into partitions, largest first, pruning them with any predicates on ``file``."""
        file_system, path = resolve_filesystem(self._uri)
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            entries = file_system.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file and file.path.endswith((".warc", ".warc.gz"))
            ]
        groups = [[]]
        remaining_bytes = self._partition_bytes
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if all(
                predicate(file.path)
                for (column,), predicate in self._tests
                if column == "file"
            ):
                if groups[-1] and file.size > remaining_bytes:
                    groups.append([])
                    remaining_bytes = self._partition_bytes
                groups[-1].append(file.path)
                remaining_bytes -= file.size
        return [api.InputPartition(group) for group in groups]

    def read(self, partition: api.InputPartition) -> Batches:
        """Yield a partition's matching records in size-bounded batches."""
        file_system, _ = resolve_filesystem(self._uri)
        rows, batch_bytes = [], 0
        for path in partition.value:
            with io.BufferedReader(
                file_system.open_input_file(path), _BLOCK_READ_BYTES
            ) as file:
                try:
                    for record in self._records(path, _ArchiveStream(file)):
                        rows.append(record)
                        batch_bytes += _HEADER_READ_BYTES + len(
                            record.get("payload", b"")
                        )
                        if batch_bytes >= SLICE_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, self._schema)
                            rows, batch_bytes = [], 0
                except (EOFError, ValueError, zlib.error) as error:
                    raise ValueError(
                        f"The archive {path} is damaged: {error}"
                    ) from error
        if rows:
            yield pa.RecordBatch.from_pylist(rows, self._schema)

    def _records(self, path: str, archive: _ArchiveStream) -> Iterator[dict]:
        needs_block = not _BLOCK_COLUMNS.isdisjoint(self._schema.names)
        for offset, raw_headers in iter(archive.next_head, None):
            record = _parse_headers(raw_headers) | {"file": path, "offset": str(offset)}
            if not record.get("content_length", "").isdecimal():
                raise ValueError(f"the record at byte {offset} has no length")
            length = int(record["content_length"])
            for name in self._integers:
                record[name] = (
                    int(record[name])
                    if re.fullmatch(r"-?\d+", record.get(name, ""))
                    else None
                )
            matches_filters = all(
                predicate(record.get(column)) for (column,), predicate in self._tests
            )
            if matches_filters and needs_block:
                record |= _parse_block(
                    b"".join(archive.chunks(length)), record.get("content_type")
                )
            else:
                archive.skip(length)
            if matches_filters:
                yield record


@dataclass
class _StagedFiles(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Appends archives to a directory. Tasks write staging files, which are renamed only if the job succeeds."""

    def __init__(self, options: dict[str, str], schema: StructType) -> None:
        self._uri = options["path"]
        self._file_bytes = int(options.get("fileBytes", 1 << 30))
        self._level = int(options.get("gzipLevel", 3))
        self._headers = {
            name: "-".join(
                word.upper() if word in _HEADER_ACRONYMS else word.capitalize()
                for word in name.split("_")
            )
            for name in schema.names
            if name not in {"content_length", *_BLOCK_COLUMNS, *_LOCATION_COLUMNS}
        }

    def write(self, iterator: Batches) -> _StagedFiles:
        """Write a task's rows to staging files, rolling over when a file reaches ``fileBytes``."""
        file_system, folder = resolve_filesystem(self._uri)
        chunks = (
            batch.slice(start, 256)
            for batch in iterator
            for start in range(0, batch.num_rows, 256)
        )
        members = (self._member(row) for chunk in chunks for row in chunk.to_pylist())
        staged = _StagedFiles([])
        for first_member in members:
            file_system.create_dir(folder)
            staged.paths.append(f"{folder}/{uuid.uuid4().hex}.warc.gz.draft")
            with file_system.open_output_stream(
                staged.paths[-1], buffer_size=_BLOCK_READ_BYTES
            ) as file:
                for member in chain([first_member], members):
                    file.write(member)
                    if file.tell() >= self._file_bytes:
                        break
        return staged

    def commit(self, messages: list[_StagedFiles]) -> None:
        """Move the staging files of committed task attempts to their final paths."""
        file_system, folder = resolve_filesystem(self._uri)
        file_system.create_dir(folder)
        for staged_path in (path for message in messages for path in message.paths):
            file_system.move(staged_path, staged_path.removesuffix(".draft"))

    def _member(self, row: dict) -> bytes:
        http_head = (
            b""
            if row.get("http_head") is None
            else row["http_head"].encode() + b"\r\n\r\n"
        )
        block = http_head + (row.get("payload") or b"")
        fields = (
            f"{header}: {row[name]}"
            for name, header in self._headers.items()
            if row[name] is not None
        )
        lines = [field.replace("\r", "%0D").replace("\n", "%0A") for field in fields]
        warc_header = "\r\n".join(
            ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
        )
        record = b"".join([warc_header.encode(), block, b"\r\n\r\n"])
        deflated = zlib.compress(record, self._level, wbits=-15)
        lengths = struct.pack(
            "<II", _GZIP_HEAD_BYTES + len(deflated) + _GZIP_TAIL_BYTES, len(record)
        )
        return b"".join(
            [
                _GZIP_HEADER_PREFIX,
                lengths,
                deflated,
                struct.pack("<II", zlib.crc32(record), len(record)),
            ]
        )


class WarcSource(api.DataSource):
    """The ``warc`` data source. Read option: ``partitionBytes``. Write options: ``fileBytes`` and ``gzipLevel``."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return DEFAULT_SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options, schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        if overwrite:
            raise ValueError("Archives are never replaced; write with mode 'append'")
        return WarcWriter(self.options, schema)
