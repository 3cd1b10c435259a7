"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import os
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder whose entries are addressed by relative path."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.path = os.fspath(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._file_system = self._path_class(self.path).getFileSystem(hadoop_conf)

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def __contains__(self, name: str) -> bool:
        return self._file_system.exists(self._entry(name))

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the file system scheme."""
        return (
            self._file_system.makeQualified(self._path_class(self.path))
            .toUri()
            .toASCIIString()
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the target already exists."""
        target = self._entry(new_name)
        if self._file_system.exists(target):
            raise FileExistsError(self / new_name)
        self._file_system.mkdirs(target.getParent())
        if not self._file_system.rename(self._entry(name), target):
            raise OSError(f"Could not move {self / name} to {self / new_name}")

    def files_in(self, name: str) -> list[str]:
        """Recursively list a subfolder's files as relative paths; empty if it does not exist."""
        files = []
        for status in (
            self._file_system.listStatus(self._entry(name)) if name in self else []
        ):
            child = status.getPath().getName()
            nested = self.files_in(f"{name}/{child}") if status.isDirectory() else None
            files += (
                [child] if nested is None else [f"{child}/{file}" for file in nested]
            )
        return files

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._file_system.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def _entry(self, name: str):
        return self._path_class(self / name)


class ScratchFolder(Folder):
    """A uniquely named temporary folder. The library never deletes any other kind of folder."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/step-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._path_class(self.path), True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._path_class(self.path))
