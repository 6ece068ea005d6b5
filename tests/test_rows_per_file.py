"""Loaded rows per file name, against Python's own reading of the same files."""

import csv
import io
from collections import Counter

import pyarrow.parquet as pq

from compare import data_dir
from lakeshelf.plans import landing


def test_rows_per_source_file(spark):
    base = data_dir("sf0.001")
    files = {}
    for file in sorted(pq.read_table(f"{base}/landing_files.parquet").to_pylist(), key=lambda f: f["arrival_time"]):
        if "/input/" in file["path"] and file["path"].endswith(".csv"):
            files.setdefault(file["path"], file["content"])
    expected = Counter()
    for path, content in files.items():
        rows = [row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")) if row]
        if len(rows) > 1:
            expected[path.rsplit("/", 1)[-1]] += len(rows) - 1
    got = {r["__file"]: r["n_rows"] for r in landing.rows_per_source_file(spark, base).collect()}
    assert expected and got == dict(expected)
