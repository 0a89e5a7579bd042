"""A plain-Python reading of the yearly names members, to check the Spark jobs."""

from __future__ import annotations

import io
import re
import zipfile

import pyarrow.parquet as pq

YEARLY = re.compile(r"^yob([0-9]{4})\.txt$")


def member_lines(archives_path: str, member=YEARLY):
    """(archive, member, year, line_number, line) for every non-empty line."""
    out = []
    for row in pq.read_table(archives_path, columns=["path", "content"]).to_pylist():
        try:
            archive = zipfile.ZipFile(io.BytesIO(row["content"]))
        except zipfile.BadZipFile:
            continue
        for info in archive.infolist():
            leaf = info.filename.rsplit("/", 1)[-1]
            m = member.match(leaf)
            if info.is_dir() or not m:
                continue
            text = archive.read(info).decode("utf-8", errors="replace")
            text = text[1:] if text.startswith("﻿") else text
            for number, line in enumerate(text.split("\n"), start=1):
                line = line[:-1] if line.endswith("\r") else line
                if line:
                    out.append((row["path"], info.filename, int(m.group(1)), number, line))
    return out


def is_valid(line: str) -> bool:
    parts = line.split(",")
    return len(parts) == 3 and re.fullmatch(r"[0-9]+", parts[2]) is not None and int(parts[2]) < 2**63


def valid_rows(archives_path: str):
    rows = []
    for archive, _, year, _, line in member_lines(archives_path):
        if is_valid(line):
            name, gender, count = line.split(",")
            rows.append((archive, year, name, gender, int(count)))
    return rows
