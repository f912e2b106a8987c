"""Files on any store that Spark can reach, and small texts that are replaced as a whole."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import cache
from pathlib import Path

from pyspark.sql import SparkSession


@cache
def _hadoop(spark: SparkSession) -> tuple:
    # Looking a class up costs a call for each part of its name.
    return spark._jvm.org.apache.hadoop.fs.Path, spark._jsc.hadoopConfiguration()


def _path(spark: SparkSession, name: str):
    make, settings = _hadoop(spark)
    path = make(name)
    return path, path.getFileSystem(settings)


def is_local(spark: SparkSession, name: str) -> bool:
    """Whether a path is on the machine's own file system."""
    return _path(spark, name)[1].getUri().getScheme() == "file"


def write_text(spark: SparkSession, name: str, text: str) -> None:
    """Write a new file."""
    path, store = _path(spark, name)
    if is_local(spark, name):
        # Hadoop runs shell commands for each file that it makes on a local disk.
        file = Path(path.toUri().getPath())
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(text, encoding="utf-8", newline="")
        return
    stream = store.create(path)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, name: str) -> str | None:
    """The text of a small file, or None if there is no such file."""
    path, store = _path(spark, name)
    if is_local(spark, name):
        file = Path(path.toUri().getPath())
        return file.read_text(encoding="utf-8") if file.exists() else None
    if not store.exists(path):
        return None
    size = store.getFileStatus(path).getLen()
    stream = store.open(path)
    try:
        return bytes(stream.readNBytes(size)).decode("utf-8")
    finally:
        stream.close()


def column_name(spark: SparkSession, address: str) -> str:
    """A file's encoded address in the form of ``_metadata.file_path``."""
    return _hadoop(spark)[0](address).toString()


def file_name(spark: SparkSession, address: str) -> str:
    """The real name of a file of ``_metadata.file_path``, where spaces and some signs are encoded."""
    return _hadoop(spark)[0](spark._jvm.java.net.URI(address)).toString()


def file_sizes(spark: SparkSession, files: Sequence[str]) -> list[int]:
    """Bytes of each file, by its encoded address."""
    return [store.getFileStatus(path).getLen() for path, store in (_path(spark, file_name(spark, f)) for f in files)]


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Bytes of all files below a folder."""
    path, store = _path(spark, folder)
    return store.getContentSummary(path).getLength()


def names_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in a folder, in order; none if there is no such folder."""
    path, store = _path(spark, folder)
    return sorted(found.getPath().getName() for found in store.listStatus(path)) if store.exists(path) else []


def folder_state(spark: SparkSession, folder: str) -> str:
    """A text that changes when a file of the folder, or the single file, is written anew."""
    path, store = _path(spark, folder)
    return ";".join(sorted(f"{f.getPath().getName()}:{f.getLen()}:{f.getModificationTime()}" for f in store.listStatus(path)))


class Register:
    """A small text in a folder.  Readers find the old or the new one, never a part.

    Each text is a new file whose number is one higher; the highest number counts.  A
    file gets its number only once it is complete.  One process writes at a time.
    """

    KEPT = 5  # older texts stay for readers that have just listed the folder

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.made: list[str] = []
        self.known: tuple[int, str | None] = (0, None)

    def _latest(self) -> int:
        # Numbers only grow, so the folder is listed only when there is a newer text than the one known.
        if self.known[0]:
            path, store = _path(self.spark, f"{self.folder}/{self.known[0] + 1:010d}")
            if not store.exists(path):
                return self.known[0]
        numbers = [int(name) for name in names_in(self.spark, self.folder) if name.isdigit()]
        return max(numbers, default=0)

    def read(self) -> str | None:
        """The latest text, or None before the first."""
        latest = self._latest()
        if latest == self.known[0]:
            return self.known[1]
        self.known = latest, read_text(self.spark, f"{self.folder}/{latest:010d}")
        return self.known[1]

    def replace(self, text: str) -> None:
        """Make ``text`` the latest."""
        number = self._latest() + 1
        target = f"{self.folder}/{number:010d}"
        draft, store = _path(self.spark, f"{self.folder}/_draft-{uuid.uuid4().hex}")
        write_text(self.spark, draft.toString(), text)
        if not store.rename(draft, _path(self.spark, target)[0]):
            raise OSError(f"{target} exists already: another process writes here too")
        self.known = number, text
        self.made.append(target)
        while len(self.made) > self.KEPT:
            store.delete(_path(self.spark, self.made.pop(0))[0], False)


def remove_own_folder(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller has written in this run."""
    path, store = _path(spark, folder)
    store.delete(path, True)
