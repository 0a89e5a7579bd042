"""Zip archives held as binary rows (path, content), as Spark's ``binaryFile``
source lists them.

Only the unzip step runs in Python: ``mapInPandas`` tasks open archives from
their bytes and stream out one row per member or per text line, in bounded
batches. Everything after that (splitting fields, validating, typing,
aggregating) is Spark expressions. Work is spread over tasks by a hash of the
archive path, or of (archive, member) for reading lines, because a table of
archives may keep many of them in one Parquet row group.
"""

from __future__ import annotations

import io
import logging
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark import cloudpickle

log = logging.getLogger(__name__)

# Member file names of the yearly names files: "yob" then a four-digit year.
YEARLY_MEMBER = r"^yob[0-9]{4}\.txt$"
BOM = "﻿"
BATCH_LINES = 50_000

MEMBER_SCHEMA = "archive string, member string, size bigint, error string"
LINE_SCHEMA = "archive string, member string, line_number bigint, line string"

# Python workers receive this module's task code by value, so executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_archive_files(spark: SparkSession, path: str, glob: str = "*.zip") -> DataFrame:
    """Zip files of a folder as (path, modificationTime, length, content) rows."""
    return spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path)


def _spread(archives: DataFrame) -> DataFrame:
    return archives.select("path", "content").repartition("path")


def _members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for path, content in zip(batch["path"], batch["content"]):
            try:
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if not info.is_dir():
                            out.append((path, info.filename, int(info.file_size), None))
            except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
                out.append((path, None, None, f"{type(exc).__name__}: {exc}"))
        yield pd.DataFrame(out, columns=["archive", "member", "size", "error"])


def archive_members(archives: DataFrame) -> DataFrame:
    """Every member of every archive, directories excluded. An archive that
    cannot be opened gives one row with NULL member and its error."""
    return _spread(archives).mapInPandas(_members, MEMBER_SCHEMA)


def _stored_bytes(content: bytes, info: zipfile.ZipInfo) -> bytes:
    """A member's bytes as they lie in the archive, after its local header."""
    start = info.header_offset
    name, extra = struct.unpack_from("<HH", content, start + 26)
    start += 30 + name + extra
    return content[start:start + info.compress_size]


def _unit(path: str, content: bytes, archive: zipfile.ZipFile, info: zipfile.ZipInfo) -> pd.DataFrame:
    """A member to be unpacked by another task. Members packed by a rarer method
    than deflating are unpacked here, since only the archive's reader knows how."""
    method = info.compress_type
    if method in (zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED):
        data = _stored_bytes(content, info)
    else:
        try:
            method, data = zipfile.ZIP_STORED, archive.read(info)
        except Exception as exc:  # each method has errors of its own
            raise ValueError(f"{info.filename} of {path} cannot be unpacked: {exc}") from exc
    return pd.DataFrame({"archive": [path], "member": [info.filename], "method": [method], "crc": [info.CRC], "content": [data]})


def _units_of(member_pattern: str):
    """One row per matching member with its own bytes only, so an
    archive of many members isn't sent once for each of them."""
    pattern = re.compile(member_pattern)

    def units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                try:
                    archive = zipfile.ZipFile(io.BytesIO(content))
                except (zipfile.BadZipFile, OSError, ValueError, EOFError) as exc:
                    log.warning("archive %s cannot be opened and gives no lines: %s", path, exc)
                    continue
                with archive:
                    for info in archive.infolist():
                        if not info.is_dir() and pattern.match(info.filename.rsplit("/", 1)[-1]):
                            yield _unit(path, content, archive, info)

    return units


def _unpacked(path: str, member: str, method: int, crc: int, content: bytes) -> bytes:
    """A member's own bytes; a damaged member fails the load by name."""
    try:
        data = content if method == zipfile.ZIP_STORED else zlib.decompress(content, -zlib.MAX_WBITS)
    except zlib.error as exc:
        raise ValueError(f"{member} of {path} is damaged: {exc}") from exc
    if zlib.crc32(data) != crc:
        raise ValueError(f"{member} of {path} is damaged: wrong checksum")
    return data


def _member_lines(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The non-empty lines of each (archive, member, content) row, in batches."""
    columns = ["archive", "member", "line_number", "line"]
    rows: list[tuple] = []
    for batch in batches:
        for unit in batch.itertuples(index=False):
            path, member = unit.archive, unit.member
            text = _unpacked(*unit).decode("utf-8", errors="replace")
            if text.startswith(BOM):
                text = text[1:]
            for number, line in enumerate(text.split("\n"), start=1):
                if line.endswith("\r"):
                    line = line[:-1]
                if line:
                    rows.append((path, member, number, line))
                if len(rows) >= BATCH_LINES:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=columns)


def member_lines(archives: DataFrame, member_pattern: str = YEARLY_MEMBER) -> DataFrame:
    """Non-empty text lines of the members whose last path component matches
    ``member_pattern``: UTF-8, split on LF with a trailing CR removed, a
    leading byte-order mark dropped. Line numbers count empty lines too.
    Archives that cannot be opened give no lines (``archive_members`` reports
    them).

    The work is split by member, not by archive: a first pass lists the
    matching members of each archive, the (archive, member) units are
    shuffled apart, and each task decompresses only its own member. An archive
    holding a third of all names is therefore unzipped by many tasks.
    """
    units = archives.select("path", "content").mapInPandas(
        _units_of(member_pattern), "archive string, member string, method int, crc bigint, content binary")
    return units.repartition("archive", "member").mapInPandas(_member_lines, LINE_SCHEMA)


# The whole field, a stray carriage return included.
DECIMAL = r"\A[0-9]+\z"


def delimited_fields(lines: DataFrame, separator: str = ",", fields: int = 3) -> DataFrame:
    """Adds ``fields`` (the split line) and ``valid``: exactly ``fields``
    parts and a last part of decimal digits that fits a bigint. Nothing is
    trimmed or re-cased."""
    parts = F.split(F.col("line"), re.escape(separator), -1)
    last = F.try_element_at(parts, F.lit(fields))
    valid = ((F.size(parts) == fields) & last.rlike(DECIMAL) & last.try_cast("bigint").isNotNull())
    reason = (F.when(F.size(parts) != fields, F.concat(F.lit("expected 3 fields, found "), F.size(parts).cast("string")))
               .when(~last.rlike(DECIMAL), F.lit("count is not a decimal integer"))
               .when(last.try_cast("bigint").isNull(), F.lit("count does not fit a bigint")))
    return lines.withColumn("fields", parts).withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn(
        "reason", F.when(~F.col("valid"), reason))
