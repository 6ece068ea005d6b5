"""Tokenize CSV file contents held in a binary column.

Landing files arrive as rows of a binary file listing (``path``, ``content``),
so Spark's file-based CSV reader cannot see them. These Arrow-batched UDFs split
each file's bytes into records and fields; everything after that --
matching fields to columns by header name, rescuing unexpected values, tagging
and loading -- is done with built-in Spark expressions.

Rules: UTF-8 with an optional byte-order mark; LF or CRLF line ends; RFC 4180
quoting (a quoted field may hold commas, doubled quotes and line breaks); blank
lines are skipped; an empty field is NULL; nothing is trimmed or converted.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module's code with the UDFs, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROWS_TYPE = T.ArrayType(T.ArrayType(T.StringType()))
RECORD = pa.list_(pa.string())
# Records held as Python objects, which take many times the room of their text, before they become an Arrow array.
RECORDS_AT_ONCE = 1000


def decode(content: bytes | None) -> str:
    if content is None:
        return ""
    text = bytes(content).decode("utf-8", errors="replace")
    return text[1:] if text.startswith("﻿") else text


def _fields(record: list[str]) -> list[str | None]:
    return [value if value != "" else None for value in record]


def _reader(lines):
    """A CSV reader for fields of any length. The limit belongs to the process, so it is lifted where the reading is done."""
    csv.field_size_limit(sys.maxsize)
    return csv.reader(lines, strict=False)


def _records(text: str) -> Iterator[list[str | None]]:
    return (_fields(r) for r in _reader(io.StringIO(text, newline="")) if r)


def split_records(text: str) -> list[list[str | None]]:
    """All non-blank CSV records of a text, the header first."""
    return list(_records(text))


def split_physical_lines(text: str) -> list[list[str | None]]:
    """Each non-blank physical line parsed on its own, as a reader without multi-line records does."""
    out = []
    for line in text.split("\n"):
        if line.endswith("\r"):
            line = line[:-1]
        if not line.strip():
            continue
        out.append(_fields(next(_reader([line]), [])))
    return out


def first_record(text: str) -> list[str | None]:
    reader = _reader(io.StringIO(text, newline=""))
    for r in reader:
        if r:
            return _fields(r)
    return []


def record_array(text: str) -> pa.ListArray:
    """An array with one value: the records of a text."""
    parts = [pa.array(some, RECORD) for some in batched(_records(text), RECORDS_AT_ONCE)]
    records = pa.concat_arrays(parts) if parts else pa.array([], RECORD)
    return pa.ListArray.from_arrays(pa.array([0, len(records)], pa.int32()), records)


@F.arrow_udf(ROWS_TYPE)
def csv_records(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Records of each file's content (header first) as arrays of fields. Files are handed on one by one, so a worker holds one file's records."""
    for batch in contents:
        for content in batch:
            yield record_array(decode(content.as_py()))


@F.arrow_udf(ROWS_TYPE)
def csv_physical_lines(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each non-blank physical line of each file as an array of fields."""
    for batch in contents:
        for content in batch:
            yield pa.array([split_physical_lines(decode(content.as_py()))], pa.list_(RECORD))


@F.arrow_udf(T.ArrayType(T.StringType()))
def csv_header(contents: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The header record of each file (empty for an empty file)."""
    for batch in contents:
        yield pa.array([first_record(decode(content.as_py())) for content in batch], RECORD)
