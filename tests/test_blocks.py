"""The block reader against Python's csv module on whole files, with blocks of any size."""

from __future__ import annotations

import csv
import gzip
import io

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashlake.contract import PEOPLE
from crashlake.sources import scan

HEADERS = list(reversed(PEOPLE.headers))
PARTS = ["", "a", "é", '"', "5\" pipe", 'say "x", then', "two\nlines", "\r\n", 'end"', "1,000", "\n\n\n", '"",\n"']


def content(random, n: int, ending: str) -> bytes:
    """Made-up records with quotation marks and line breaks inside cells, ragged rows and blank lines."""
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator=ending)
    writer.writerow(HEADERS)
    for i in range(n):
        if i % 17 == 5:
            out.write(ending)
        if i % 13 == 7:
            out.write(f'stray 5" pipe,x"y",z"{ending}')  # marks inside unquoted cells are text
        writer.writerow(random.choice(PARTS, int(random.integers(1, 25))))
    return out.getvalue().encode()


def files_of(spark, scratch, contents):
    rows = []
    for i, data in enumerate(contents):
        path = scratch / f"injuredwitnesspassengers_{2000 + i}.csv"
        path.write_bytes(data)
        rows.append((i, str(path), len(data)))
    return spark.createDataFrame(rows, "file_id long, file_path string, size_bytes long")


def test_scan_reads_a_file_in_blocks_and_numbers_no_blank_lines(spark, scratch):
    random = np.random.default_rng(8)
    plain = [content(random, 50, "\n"), content(random, 50, "\r\n")]
    files = files_of(spark, scratch, [*plain, gzip.compress(plain[1])]).drop("size_bytes")
    expected = set()
    for i, data in enumerate([*plain, plain[1]]):
        rows = [row for row in csv.reader(io.StringIO(data.decode(), newline="")) if row][1:]
        expected |= {(i, number, len(row), row[-1] if len(row) == len(HEADERS) else None) for number, row in enumerate(rows, start=1)}
    first = F.when(F.col("field_count") == len(HEADERS), F.col(PEOPLE.cell_names[0]))
    for size in (97, 1 << 20):
        found = scan.scan_extracts(files, PEOPLE, block_bytes=size).select("file_id", "record_no", "field_count", first)
        assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_strict_scan_names_the_first_bad_record(spark, scratch):
    header = ",".join(HEADERS).encode()
    files = files_of(spark, scratch, [header + b"\na\n\nb\xff\nc\xff\n"]).drop("size_bytes")  # made-up broken text
    with pytest.raises(scan.ScanError, match="record 2 of file 0: .*line 4"):
        scan.scan_extracts(files, PEOPLE)
