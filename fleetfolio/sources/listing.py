"""List and read raw files on the executors, using any file system that pyarrow supports."""

from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from fleetfolio.operators.relational import union_all
from fleetfolio.session import get_shuffle_partitions
from fleetfolio.sources.folders import Location
from fleetfolio.sources.scratch import materialize

ENTRIES_PER_BATCH = 10_000
ENTRY_SCHEMA = pa.schema(
    {
        "relative_path": pa.string(),
        "is_folder": pa.bool_(),
        "file_modified_at": pa.timestamp("us", "UTC"),
        "file_size_bytes": pa.int64(),
    }
)


def list_files(root: Location) -> DataFrame:
    """Recursively list each file's ``file_path``, ``relative_path``, modification time and size.

    Hidden and empty files are included. One job per depth level lists that level's directories in parallel.
    """
    root_path, uri = root.qualified()

    def list_directories(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for directory in (
            path for batch in batches for path in batch["relative_path"].to_pylist()
        ):
            for entry_batch in batched(
                filesystem.get_file_info(fs.FileSelector(base_path + directory)),
                ENTRIES_PER_BATCH,
            ):
                entries = [
                    entry
                    for entry in entry_batch
                    if entry.type in (fs.FileType.File, fs.FileType.Directory)
                ]
                rows = [
                    (
                        entry.path.removeprefix(base_path),
                        not entry.is_file,
                        entry.mtime,
                        entry.size,
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_struct_array(
                    pa.array(rows, pa.struct(ENTRY_SCHEMA))
                )

    level_dfs = []
    dirs_df = root.spark.range(1).select(F.lit("").alias("relative_path"))
    dir_count = 1
    while dir_count:
        partitioned_df = dirs_df.repartition(
            min(dir_count, get_shuffle_partitions(root.spark))
        )
        level_dfs.append(
            materialize(
                partitioned_df.mapInArrow(
                    list_directories, from_arrow_schema(ENTRY_SCHEMA)
                ),
                "listing",
            )
        )
        dirs_df = level_dfs[-1].where("is_folder").select("relative_path")
        dir_count = dirs_df.count()
    files = union_all(level_dfs).where("NOT is_folder").drop("is_folder")
    return files.withColumn("file_path", F.concat(F.lit(root_path), "relative_path"))


def with_content(files: DataFrame, root: Location) -> DataFrame:
    """Add a ``file_content`` column with each file's bytes to the output of ``list_files``."""
    _, uri = root.qualified()

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base_path = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row_index, path in enumerate(batch["relative_path"].to_pylist()):
                with filesystem.open_input_stream(
                    base_path + path, compression=None
                ) as file:
                    yield batch.slice(row_index, 1).append_column(
                        "file_content", pa.array([file.read()], pa.binary())
                    )

    return files.mapInArrow(
        read_files, files.withColumn("file_content", F.lit(None).cast("binary")).schema
    )
