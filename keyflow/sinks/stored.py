"""Stored tables and topics that are replaced in one step, whole or in parts.

A table's state is a small commit file that names the folder of each of its
parts. A job writes new parts beside the old ones and then adds the next
commit. Readers see the old state until then, and a job that stops midway
leaves it whole. Commits are numbered, and only one job can take a number.

The file system must rename without overwriting in one step, as HDFS does.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class ConcurrentChange(RuntimeError):
    """Another job has changed the table since this one read it."""


class CommitLog:
    """Small JSON files named by a number, each written once and never changed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.folder = self._path(folder)
        self.fs = self.folder.getFileSystem(self.conf)

    def _path(self, *names):
        return self.jvm.org.apache.hadoop.fs.Path(*names)

    def numbers(self) -> list[int]:
        if not self.fs.exists(self.folder):
            return []
        names = (s.getPath().getName() for s in self.fs.listStatus(self.folder))
        return sorted(int(n.removesuffix(".json")) for n in names if n[0] != "." and n.endswith(".json"))

    def read(self, number: int) -> dict:
        stream = self.fs.open(self._path(self.folder, f"{number}.json"))
        try:
            return json.loads(self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, content: dict) -> bool:
        """Write entry ``number`` if no job has; says whether this one did.

        The file gets its name only when it is complete."""
        self.fs.mkdirs(self.folder)
        draft, final = self._path(self.folder, f".{uuid.uuid4().hex}"), self._path(self.folder, f"{number}.json")
        stream = self.fs.create(draft, False)
        stream.write(json.dumps(content).encode())
        stream.close()
        try:
            if self.fs.getUri().getScheme() == "file":
                # a rename on local disk may overwrite; a second link to the file can't
                nio = self.jvm.java.nio.file
                local = [self.jvm.java.io.File(p.toUri().getPath()).toPath() for p in (final, draft)]
                nio.Files.createLink(*local)
            else:
                files = self.jvm.org.apache.hadoop.fs.FileContext.getFileContext(self.fs.getUri(), self.conf)
                rename = self.jvm.org.apache.hadoop.fs.Options.Rename
                files.rename(draft, final, self.jvm.java.lang.reflect.Array.newInstance(rename.NONE.getClass(), 0))
            return True
        except Exception:
            if self.fs.exists(final):
                return False
            raise
        finally:
            self.fs.delete(draft, False)


class StoredTable:
    """A table in a folder, made of named parts; see the module's description."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.log = CommitLog(spark, f"{self.folder}/commits")

    def state(self) -> tuple[int, dict]:
        """The number and content of the last commit; 0 and no parts before the first."""
        numbers = self.log.numbers()
        return (numbers[-1], self.log.read(numbers[-1])) if numbers else (0, {"parts": {}})

    def read(self, parts: list[str] | None = None) -> DataFrame | None:
        """The stored rows, of all parts or the named ones; None if there are none."""
        found = self.state()[1]["parts"]
        paths = [f"{self.folder}/{p}" for name, p in found.items() if parts is None or name in parts]
        return self.spark.read.parquet(*paths) if paths else None

    def write(self, rows: DataFrame, by: str | None = None) -> dict[str, str]:
        """Write rows beside the stored ones and return the new parts; they count once they are committed.

        With ``by`` each value of that column is a part of its own, and the column is left out of the files.
        """
        path = f"data/{uuid.uuid4().hex}"
        if by is None:
            rows.write.parquet(f"{self.folder}/{path}")
            return {"all": path}
        rows.write.partitionBy(by).parquet(f"{self.folder}/{path}")
        written = self.log._path(f"{self.folder}/{path}")
        names = [s.getPath().getName() for s in self.log.fs.listStatus(written) if s.isDirectory()]
        return {name.split("=", 1)[1]: f"{path}/{name}" for name in names}

    def commit(self, after: int, parts: dict[str, str], **facts) -> None:
        """Make ``parts`` the table's state, if it is still that of commit ``after``. ``facts`` are kept with it."""
        if not self.log.add(after + 1, {"parts": parts, **facts}):
            raise ConcurrentChange(f"{self.folder} has changed since commit {after}")

    def replace(self, rows: DataFrame, **facts) -> None:
        """Put ``rows``, which may come from the table itself, in place of all stored rows."""
        after = self.state()[0]
        self.commit(after, self.write(rows), **facts)

    def superseded(self) -> list[str]:
        """Folders that held rows of earlier states only. Delete them when no reader needs those any more."""
        entries = [self.log.read(n)["parts"].values() for n in self.log.numbers()]
        return [f"{self.folder}/{p}" for p in sorted(set().union(*entries) - set(entries[-1]))] if entries else []
