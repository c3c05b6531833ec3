"""File system operations that DataFrame readers and writers do not provide.

They use the Hadoop FileSystem API, so they work on any storage that the session can read.
"""

import json
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

_PARALLEL_REQUESTS = 64
_SPARK_ARTIFACT_PATTERN = r"_SUCCESS|_temporary|\.spark-staging-.*|\..*\.crc"


def literal_path(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._store = self._at("").getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._store.makeQualified(self._at("")).toUri().toASCIIString()

    def sibling(self, prefix: str) -> "Folder":
        """Return the sibling directory named ``prefix`` followed by this directory's name."""
        qualified_path = self._store.makeQualified(self._at(""))
        parent = qualified_path.getParent().toString().rstrip("/")
        return Folder(self.spark, f"{parent}/{prefix}{qualified_path.getName()}")

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or its entry ``name``, exists."""
        return self._store.exists(self._at(name))

    def is_folder(self, name: str = "") -> bool:
        """Return whether this path, or its entry ``name``, is a directory."""
        return self._store.getFileStatus(self._at(name)).isDirectory()

    def names(self, subdir: str = "", hidden: bool = False) -> list[str]:
        """List sorted entry names, optionally with ``hidden`` ones; empty for a missing path."""
        if not self.exists(subdir):
            return []
        names = (
            status.getPath().getName()
            for status in self._store.listStatus(self._at(subdir))
        )
        return sorted(
            name for name in names if hidden or not name.startswith((".", "_"))
        )

    def require_only(self, pattern: str) -> None:
        """Raise unless every entry is previous output matching ``pattern`` or a Spark artifact."""
        for name in self.names(hidden=True):
            if not re.fullmatch(f"{pattern}|{_SPARK_ARTIFACT_PATTERN}", name):
                raise FileExistsError(
                    f"{self.path} is not overwritten, because it holds {name}."
                )

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file."""
        stream = self._store.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_note(self, name: str, **values: Any) -> None:
        """Write ``values`` to a small JSON metadata file, overwriting its contents."""
        self.write_text(f"{name}.json", json.dumps(values))

    def read_note(self, name: str) -> dict[str, Any]:
        """Read a JSON metadata file, returning ``{}`` if it is missing or partially written."""
        if not self.exists(f"{name}.json"):
            return {}
        stream = self._store.open(self._at(f"{name}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except ValueError:
            return {}
        finally:
            stream.close()

    def rename_files(self, name_fn: Callable[[str], str]) -> None:
        """Rename each data file in the directory to ``name_fn(name)``."""

        def rename(name: str) -> None:
            if not self._store.rename(self._at(name), self._at(name_fn(name))):
                raise OSError(f"Could not rename {name} in {self.path}.")

        with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
            list(pool.map(rename, self.names()))

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subdirectory without creating it."""
        return OwnFolder(self, f"{prefix}{uuid.uuid4().hex[:16]}")


class OwnFolder:
    """A directory named and written by this run. A run only ever deletes directories it owns."""

    def __init__(self, parent: Folder, name: str):
        self.name = name
        self.path = f"{parent.path}/{name}"
        self._parent = parent

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._parent._store.delete(self._parent._at(self.name), True)

    def remove_at_exit(self) -> None:
        """Create the directory and mark it for deletion when the Spark application exits."""
        path = self._parent._at(self.name)
        self._parent._store.mkdirs(path)
        self._parent._store.deleteOnExit(path)
