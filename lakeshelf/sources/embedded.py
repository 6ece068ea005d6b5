"""Decode Parquet files delivered as binary contents of a file listing.

Spark's Parquet reader needs files on storage; a listing row carries the
file's bytes instead. Each task decodes its files with Arrow and emits their
rows as Arrow batches, so the rows never pass through the driver and Spark
spreads the files over the cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def parquet_rows(files: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``path`` plus ``columns`` (as strings) for every row of every file; absent columns are NULL.

    Columns are matched by name, exactly first and then ignoring case.
    """
    schema = "path string, " + ", ".join(f"`{c}` string" for c in columns)

    def decode(batches):
        import io

        import pyarrow as pa
        import pyarrow.parquet as pq

        for batch in batches:
            paths = batch.column(batch.schema.get_field_index("path")).to_pylist()
            contents = batch.column(batch.schema.get_field_index("content")).to_pylist()
            for path, content in zip(paths, contents):
                if not content:
                    continue
                table = pq.read_table(io.BytesIO(content))
                n = table.num_rows
                names = {name.lower(): name for name in reversed(table.column_names)}
                arrays = {"path": pa.array([path] * n, pa.string())}
                for c in columns:
                    src = c if c in table.column_names else names.get(c.lower())
                    arrays[c] = (table.column(src).cast(pa.string()).combine_chunks() if src is not None
                                 else pa.nulls(n, pa.string()))
                yield from pa.Table.from_pydict(arrays).to_batches()

    return files.select("path", "content").mapInArrow(decode, schema)
