"""Folder operations on the Hadoop-compatible file system that Spark is configured to use."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """Path wrapper providing file system operations that Spark's readers and writers lack."""

    spark: SparkSession = field(repr=False, compare=False)
    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "Folder":
        """Return the folder at ``path``, fully qualified against the default file system."""
        folder = cls(spark, str(path))
        return cls(spark, folder._fs.makeQualified(folder._path).toString())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self.uri.rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        return Folder(self.spark, self.uri.rpartition("/")[0])

    @property
    def encoded_uri(self) -> str:
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, has any matches."""
        return bool(self._fs.globStatus(self._path))

    def make(self) -> "Folder":
        self._fs.mkdirs(self._path)
        return self

    def make_temporary(self) -> "Folder":
        """Create a temporary subfolder that is deleted when the application exits."""
        temp_folder = (self / uuid4().hex).make()
        self._fs.deleteOnExit(temp_folder._path)
        return temp_folder

    def names(self) -> list[str]:
        """Return the sorted entry names visible to Spark, or ``[]`` if the folder is missing."""
        if not self.exists():
            return []
        entry_names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def newest_version(self) -> "Folder | None":
        """Return the highest-numbered version in this folder, or None if there are none."""
        names = self.names()
        return self / names[-1] if names else None

    def next_version(self, label: str) -> "Folder":
        """Return the path for the next version, named ``{number}-{label}``."""
        names = self.names()
        number = int(names[-1].partition("-")[0]) + 1 if names else 1
        return self / f"{number:09d}-{label}"

    def has_version(self, label: str) -> bool:
        return any(name.partition("-")[2] == label for name in self.names())

    def move_to(self, target: "Folder") -> None:
        """Rename this path to ``target``. The target must not exist, but its parent must."""
        if target.exists():
            raise FileExistsError(f"{target.uri} was written by another job")
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"could not rename {self.uri} to {target.uri}")

    def swap_into(self, target: "Folder") -> None:
        """Move entries from ``self/new`` into ``target``, backing up replaced ones to ``self/old``.

        Nothing is deleted, and an interrupted swap can be resumed by calling this again.
        """
        for name in (self / "new").names():
            source = self / "new" / name
            destination = target / name
            # Check the destination first so an entry just moved by another job is not seen as old.
            if destination.exists() and source.exists():
                destination.move_to((self / "old").make() / name)
            source.move_to(destination)

    @contextmanager
    def staged(self) -> Iterator["Folder"]:
        """Yield a hidden staging path and rename it to this path if the block succeeds.

        Readers never see a partial write. This requires a file system with atomic renames, as do
        Spark's default output committer and streaming checkpoints.
        """
        staging_path = self.parent / "_staging" / uuid4().hex
        try:
            yield staging_path
            staging_path.move_to(self)
        except BaseException:
            self._fs.delete(staging_path._path, True)
            raise

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically."""
        with (self / name).staged() as staging_path:
            staging_path.parent.write_text_in_place(staging_path.name, text)

    def write_text_in_place(self, name: str, text: str) -> None:
        """Create a small text file without staging; an interruption may leave it truncated."""
        stream = self._fs.create((self / name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open((self / name)._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
