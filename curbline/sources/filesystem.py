"""Helpers for managing small metadata files on any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from functools import cache

from py4j.java_gateway import JavaClass, JVMView
from pyspark.sql import SparkSession


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    """Look up and cache a class by its fully qualified name, since resolving each dotted segment scans the classpath."""
    return getattr(jvm, name)


class SharedPath:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._spark = spark
        self._new_path = _get_java_class(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files_matching(self, pattern: str) -> list[SharedPath]:
        """Recursively list the files whose names match a glob pattern, including hidden files."""
        matches, dir_glob = [], re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        while self._files.globStatus(self._new_path(f"{dir_glob}/*")):
            matches += [
                status
                for status in self._files.globStatus(
                    self._new_path(f"{dir_glob}/{pattern}")
                )
                if status.isFile()
            ]
            dir_glob += "/*"
        return [
            SharedPath(self._spark, status.getPath().toString()) for status in matches
        ]

    def copy_to(self, path: str) -> None:
        target = SharedPath(self._spark, path)
        copy = _get_java_class(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").copy
        copy(
            self._files,
            self._path,
            target._files,
            target._path,
            False,
            False,
            self._files.getConf(),
        )

    def parquet_columns(self) -> list[str]:
        """Return the column names from this Parquet file's footer."""
        jvm = self._spark._jvm
        conf = self._files.getConf()
        input_file = _get_java_class(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromPath(self._path, conf)
        # Pass explicit options so that the reader does not parse the Hadoop configuration files again.
        options = (
            _get_java_class(jvm, "org.apache.parquet.HadoopReadOptions")
            .builder(conf)
            .build()
        )
        reader = _get_java_class(
            jvm, "org.apache.parquet.hadoop.ParquetFileReader"
        ).open(input_file, options)
        try:
            schema = reader.getFileMetaData().getSchema()
            return [schema.getFieldName(i) for i in range(schema.getFieldCount())]
        finally:
            reader.close()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. If it already exists, leave it unchanged and raise `FileExistsError`."""
        temp_path = self._new_path(self._path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path} was already written by another run")


class ManagedFolder(SharedPath):
    """A folder created and owned by this object, and therefore the only kind that the library may delete."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(f"{path} already exists")
        self._files.mkdirs(self._path)

    def hand_over(self, name: str, path: str) -> None:
        """Move the file `name` from this folder to `path`, overwriting it atomically if the file system supports that."""
        rename_enum = _get_java_class(
            self._spark._jvm, "org.apache.hadoop.fs.Options"
        ).Rename
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        file_context_class = _get_java_class(
            self._spark._jvm, "org.apache.hadoop.fs.FileContext"
        )
        file_context = file_context_class.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        file_context.rename(
            self._new_path(self._path, name), self._new_path(path), options
        )

    def remove(self) -> None:
        self._files.delete(self._path, True)
