"""File operations on any file system that Spark can access through its Hadoop client."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_CONCAT = "fs.capability.paths.concat"


class FileSystem:
    """A wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._gateway = spark.sparkContext._gateway
        self._settings = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = self._class("org.apache.hadoop.fs.Path")
        self._store = self._path(location).getFileSystem(self._settings)

    def absolute(self, path: str) -> str:
        return self._store.makeQualified(self._path(path)).toString()

    def mounted(self, path: str) -> str | None:
        """Return a local path for use with `open`, or None if the file system is not locally mounted."""
        scheme, _, local_path = self.absolute(path).partition(":")
        return local_path if scheme == "file" else None

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._store.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._store.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names in `directory`, excluding the hidden ones that Spark also skips."""
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._store.listStatus(self._path(directory))
        )
        if not paths:
            return []
        # Fetch the listing from the JVM as a single `{path,path,...}` string to avoid a Py4J call per file.
        parent = paths[0].toString().rpartition("/")[0]
        listing = self._class("org.apache.commons.lang3.ArrayUtils").toString(paths)
        names = f",{listing[1:-1]}".split(f",{parent}/")[1:]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self, path: str) -> None:
        self._store.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._store.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def replace_file(self, source: str, target: str) -> None:
        """Move a fully written file to `target`, overwriting any existing file."""
        if not self.exists(target):
            self.rename(source, target)
            return
        rename_enum = self._class("org.apache.hadoop.fs.Options$Rename")
        options = self._array(rename_enum, [rename_enum.OVERWRITE])
        context = self._class("org.apache.hadoop.fs.FileContext").getFileContext(
            self._store.getUri(), self._settings
        )
        context.rename(self._path(source), self._path(target), options)

    def write(self, path: str, content: bytes) -> None:
        """Write a small file to `path`, which must not exist."""
        output = self._store.create(self._path(path), False)
        try:
            output.write(content)
        finally:
            output.close()

    def can_link(self, path: str) -> bool:
        """Return whether the file system supports native concatenation, as HDFS does."""
        return self._store.hasPathCapability(self._path(path), _CONCAT)

    def link(self, parts: Sequence[str | bytes], target: str) -> None:
        """Natively concatenate non-empty `parts` (paths or bytes) into a new file `target`, consuming the source files."""
        part_paths = [f"{target}.{index}" for index in range(len(parts))]
        for part, part_path in zip(parts, part_paths):
            if isinstance(part, bytes):
                self.write(part_path, part)
            else:
                self.rename(part, part_path)
        self.write(target, b"")
        self._store.concat(
            self._path(target),
            self._array(self._path, [self._path(path) for path in part_paths]),
        )

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Create a hidden temporary directory in `parent` and delete it recursively when the context exits."""
        temp_dir = self._new_hidden_folder(parent)
        try:
            yield temp_dir
        finally:
            self._store.delete(self._path(temp_dir), True)

    def application_folder(self, parent: str) -> str:
        """Create a hidden temporary directory in `parent` that is deleted when the application exits."""
        temp_dir = self._new_hidden_folder(parent)
        self._store.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def _new_hidden_folder(self, parent: str) -> str:
        hidden_dir = f"{parent}/_work-{uuid4().hex}"
        self.make_folder(hidden_dir)
        return hidden_dir

    def _class(self, name: str) -> JavaClass:
        return getattr(self._gateway.jvm, name)

    def _array(self, java_class: JavaClass, items: Sequence[JavaObject]) -> JavaObject:
        array = self._gateway.new_array(java_class, len(items))
        for index, item in enumerate(items):
            array[index] = item
        return array
