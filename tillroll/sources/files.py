"""Access to small metadata files on any file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory on a Hadoop-compatible file system. No method deletes or overwrites files."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        root = self._hadoop_path(str(location))
        self._file_system = root.getFileSystem(hadoop_conf)
        self.location: str = self._file_system.makeQualified(root).toString()

    def exists(self, name: str) -> bool:
        return self._file_system.exists(self._path(name))

    def is_file(self, name: str) -> bool:
        return (
            self.exists(name)
            and self._file_system.getFileStatus(self._path(name)).isFile()
        )

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(name))
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists(name) or not self._file_system.rename(
            temp_path, self._path(name)
        ):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory, failing if the target already exists."""
        target = self._path(new_name)
        self._file_system.mkdirs(target.getParent())
        if self.exists(new_name) or not self._file_system.rename(
            self._path(name), target
        ):
            raise OSError(f"{self.location}/{name} could not be renamed to {new_name}")

    def _path(self, name: str):
        return self._hadoop_path(f"{self.location}/{name}")
