"""A worker-side sink whose retried tasks never write a row twice."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrow_uri(folder: str) -> str:
    """The folder's address as Arrow's file systems know it: Spark's ``s3a://`` and ``s3n://`` are ``s3://`` there."""
    return re.sub(r"^s3[an]://", "s3://", folder)


def write_partitions_once(df: DataFrame, folder: str) -> int:
    """Write each partition of ``df`` to the new folder ``folder`` as ``part-<index>.parquet``.

    A task streams its Arrow batches to a private temporary file and then
    renames it to the partition's final name. A retried or speculative attempt
    of the same partition produces the same name, so its file replaces the
    earlier one rather than adding rows. A folder that exists already is refused, as
    its files may come from other partitions. Returns the number of rows written.
    """
    fs, base = pafs.FileSystem.from_uri(arrow_uri(folder))
    if fs.get_file_info(base).type != pafs.FileType.NotFound:
        raise FileExistsError(f"{folder} exists; each run needs a folder of its own")
    fs.create_dir(base, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        task_fs, root = pafs.FileSystem.from_uri(arrow_uri(folder))
        temp = f"{root}/_tmp-{part:05d}-{uuid.uuid4().hex}.parquet"
        final = f"{root}/part-{part:05d}.parquet"
        rows = 0
        writer = None
        with task_fs.open_output_stream(temp) as sink:
            for batch in batches:
                if writer is None:
                    writer = pq.ParquetWriter(sink, batch.schema)
                writer.write_batch(batch)
                rows += batch.num_rows
            if writer is not None:
                writer.close()
        if rows:
            task_fs.move(temp, final)
        else:
            task_fs.delete_file(temp)
        yield pa.RecordBatch.from_pydict({"rows": [rows]})

    written = df.mapInArrow(write, "rows bigint").agg(F.sum("rows")).first()[0]
    return int(written or 0)
