"""Small-file operations on any Hadoop-compatible file system, using Spark's credentials."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = uri
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(uri)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def qualified(self) -> tuple[str, str]:
        """Return the fully qualified path, both as Spark's file sources report it and as a percent-encoded URI."""
        path = self._files.makeQualified(self._path)
        return path.toString(), path.toUri().toASCIIString()

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite the file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        temp_file.move_to(self)

    def move_to(self, target: "Location") -> None:
        """Rename the file or directory. Raise ``FileExistsError`` if the target exists or the rename fails."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(target.uri)
