"""Binary file sources: directories of raw files, or Parquet tables with one file per row."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetfolio.functions.text import file_name
from fleetfolio.sources.folders import Location
from fleetfolio.sources.listing import list_files, with_content
from fleetfolio.sources.schemas import FILE_SCHEMA
from fleetfolio.sources.tables import FILE_STREAM_OPTIONS, stream_parquet

# The schema of Spark's binaryFile source, and its mapping to this library's column names.
SOURCE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
SOURCE_TO_LIBRARY_COLUMNS = {
    "path": "file_path",
    "modificationTime": "file_modified_at",
    "length": "file_size_bytes",
    "content": "file_content",
}
LIBRARY_TO_SOURCE_COLUMNS = {
    library_col: source_col
    for source_col, library_col in SOURCE_TO_LIBRARY_COLUMNS.items()
}
SOURCE_FILE_COLUMN = "_source_file"

# Matches paths that Spark's file sources skip: those with a segment that starts with a dot, or with an
# underscore unless it is a partition or Parquet metadata directory.
HIDDEN_PATH_PATTERN = r"/(?:\.|_(?!(?:common_)?metadata[^/]*/)[^/=]*(?:/|\z))"


@dataclass(frozen=True)
class FileFolder:
    """A source that recursively reads raw files under a path or URI.

    Spark skips empty files and names starting with ``_`` or ``.``, so executors list and read these through
    pyarrow. If only Spark can access the directory, set ``spark_only`` to omit them.
    """

    path: str
    spark_only: bool = False

    def stream(self, spark: SparkSession, pattern: str, state_dir: str) -> DataFrame:
        """Stream new files whose name matches the glob ``pattern``; other files are never opened.

        Files that Spark skips are each staged once as Parquet in ``state_dir`` and streamed from there.
        """
        reader = spark.readStream.format("binaryFile").schema(SOURCE_SCHEMA)
        files = reader.load(
            self.path,
            pathGlobFilter=pattern,
            recursiveFileLookup=True,
            **FILE_STREAM_OPTIONS,
        )
        files = files.withColumnsRenamed(SOURCE_TO_LIBRARY_COLUMNS)
        if not self.spark_only:
            self._pack_passed_over(spark, pattern, state_dir)
            files = files.unionByName(stream_parquet(spark, state_dir, FILE_SCHEMA))
        return files.withColumn(SOURCE_FILE_COLUMN, F.col("file_path"))

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return each file's path, name, size and modification time without opening it."""
        if self.spark_only:
            files = spark.read.format("binaryFile").load(
                self.path, recursiveFileLookup=True
            )
            return _select_file_metadata(
                files.withColumnsRenamed(SOURCE_TO_LIBRARY_COLUMNS)
            )
        return _select_file_metadata(list_files(Location(spark, self.path)))

    def _pack_passed_over(
        self, spark: SparkSession, pattern: str, state_dir: str
    ) -> None:
        root = Location(spark, self.path)
        Location(spark, f"{state_dir}/_source").write_text(self.path)
        staged_files = spark.read.schema(FILE_SCHEMA).parquet(state_dir)
        is_skipped = (F.col("file_size_bytes") == 0) | F.col("relative_path").rlike(
            HIDDEN_PATH_PATTERN
        )
        new_files = (
            filter_files_by_glob(list_files(root), pattern)
            .filter(is_skipped)
            .join(staged_files, "file_path", "left_anti")
        )
        if not new_files.isEmpty():
            with_content(new_files, root).select(*staged_files.columns).write.mode(
                "append"
            ).parquet(state_dir)


@dataclass(frozen=True)
class PackedFiles:
    """Files packed into Parquet, one per row, to avoid the file listing overhead of a large corpus."""

    path: str

    def stream(self, spark: SparkSession, pattern: str, state_dir: str) -> DataFrame:
        """Stream files whose name matches the glob ``pattern`` from new Parquet parts. ``state_dir`` is unused."""
        files = stream_parquet(spark, self.path, FILE_SCHEMA).withColumn(
            SOURCE_FILE_COLUMN, F.col("_metadata.file_path")
        )
        return filter_files_by_glob(files, pattern)

    def manifest(self, spark: SparkSession) -> DataFrame:
        """Return each file's path, name, size and modification time without reading its content."""
        return _select_file_metadata(spark.read.schema(FILE_SCHEMA).parquet(self.path))


FileSource = FileFolder | PackedFiles


def filter_files_by_glob(files: DataFrame, pattern: str) -> DataFrame:
    """Filter files by name with a case-sensitive glob. Supports ``*``, ``?``, ``[a-z]`` and ``{a,b}``."""
    if re.fullmatch(r"\*[\w.]*", pattern):
        return files.filter(F.col("file_path").endswith(pattern[1:]))
    return files.filter(
        file_name("file_path").rlike(rf"(?s)\A{_glob_to_regex(pattern)}\z")
    )


def _glob_to_regex(pattern: str) -> str:
    def translate_token(match: re.Match) -> str:
        if match["choices"] is not None:
            return f"(?:{'|'.join(map(_glob_to_regex, match['choices'].split(',')))})"
        if match["members"]:
            return f"[{re.sub('^!', '^', match['members'])}]"
        return {"*": ".*", "?": "."}.get(match[0], re.escape(match[0]))

    return re.sub(
        r"(?s)\{(?P<choices>[^}]*)\}|\[(?P<members>[^\]]+)\]|.",
        translate_token,
        pattern,
    )


def _select_file_metadata(files: DataFrame) -> DataFrame:
    name_col = file_name("file_path").alias("file_name")
    return files.select("file_path", name_col, "file_size_bytes", "file_modified_at")
