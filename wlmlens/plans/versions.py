"""Parquet tables whose partitions change in one step.

A write puts its files into a folder of its own, ``version=<name>``, beside the older ones.  Then one
small record in ``_commits`` names the folders that make up the table from now on.  So a write that stops at any
point leaves the table as it was, and readers see the old rows or the new ones, never a mixture.

A partition may hold several versions: appended rows, or later rows of the same keys, of which
readers take the newest (``read_newest``).  ``compact`` makes them one again.  Files that no record
names any more stay until someone removes them; ``unused_folders`` lists them.

The table's folder must not be read as plain Parquet once it has versions.  A table that older
programs wrote without versions is taken over as it is.  Two writers at once are safe
where the file system renames in one step (HDFS, local disks); on other stores use one writer.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Values of a partition's keys, as text.
Values = Mapping[str, str]


@dataclass
class Commit:
    """The state of a table: which versions hold each partition's rows, and what its writers noted."""

    number: int = 0
    parts: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, str] = field(default_factory=dict)


def partition_values(part: str) -> dict[str, str]:
    """``day=2026-11-01/hour=05%3A00`` as keys and values."""
    return {k: unquote(v) for k, v in (level.split("=", 1) for level in part.split("/"))}


class VersionedTable:
    """The table at ``path`` with ``schema``, partitioned by the columns ``keys``."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, list(keys)
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._files = self._at().getFileSystem(self._conf)

    def _at(self, *parts: str):
        return self._hadoop.Path("/".join([self.path, *parts]))

    def _folders(self, below: str = "") -> list[str]:
        """The partition folders in the table's folder or in one of its versions."""
        root = self._at(below) if below else self._at()
        pattern = self._hadoop.Path(root, "/".join(f"{k}=*" for k in self.keys))
        found = self._files.globStatus(pattern) or []
        return sorted("/".join(str(f.getPath()).split("/")[-len(self.keys) :]) for f in found)

    def _record(self, number: int) -> Commit:
        stream = self._files.open(self._at("_commits", f"{number:010d}.json"))
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return Commit(**json.loads(text))

    def state(self, number: int | None = None) -> Commit:
        """The table now, or after commit ``number``; a table without commits holds the partitions in its folder."""
        if number:
            return self._record(number)
        found = self._files.globStatus(self._at("_commits", "*.json")) or []
        if not found or number == 0:
            return Commit(parts={p: [""] for p in self._folders()})
        return self._record(max(int(f.getPath().getName().split(".")[0]) for f in found))

    def _publish(self, commit: Commit) -> bool:
        """Store a record under its number; False if another writer took the number."""
        draft = self._at("_commits", f"_{os.urandom(8).hex()}")
        stream = self._files.create(draft)
        stream.write(bytearray(json.dumps(vars(commit)).encode()))
        stream.close()
        context = self._hadoop.FileContext.getFileContext(self._files.getUri(), self._conf)
        options = self.spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)
        target = self._at("_commits", f"{commit.number:010d}.json")
        try:
            context.rename(self._files.makeQualified(draft), self._files.makeQualified(target), options)
        except Exception:
            self._files.delete(draft, False)
            if not self._files.exists(target):
                raise
            return False
        return True

    def write(
        self,
        rows: DataFrame,
        replace: bool = False,
        marks: Mapping[str, str] | None = None,
        read_at: Commit | None = None,
        one_file: bool = False,
    ) -> Commit:
        """Add ``rows``, or let them take the place of the partitions that they lie in (``replace``).

        ``marks`` are stored in the same step.  Rows that were made from the table itself name the state that they
        were read at: if another writer has changed one of their partitions since, the write is refused.
        With ``one_file`` each partition becomes one file; else large ones are split over several tasks.
        """
        base = read_at or self.state()
        name = f"v{base.number + 1:010d}-{os.urandom(4).hex()}"
        dealt = rows.repartition(*self.keys) if one_file else rows.hint("rebalance", *self.keys)
        dealt.write.partitionBy(*self.keys).parquet(f"{self.path}/version={name}")
        written = self._folders(f"version={name}")
        now = base
        while True:
            if replace and any(now.parts.get(p) != base.parts.get(p) for p in written):
                raise RuntimeError(f"another writer changed the same partitions of {self.path}; run this write again")
            parts = now.parts | {p: [name] if replace else [*now.parts.get(p, []), name] for p in written}
            commit = Commit(now.number + 1, parts, now.marks | dict(marks or {}))
            if self._publish(commit):
                return commit
            now = self.state()

    def read(
        self,
        where: Callable[[Values], bool] | None = None,
        state: Commit | None = None,
        columns: Iterable[str] = (),
    ) -> DataFrame:
        """The rows of all partitions, or of those whose key values pass ``where``; no other folder is opened.

        ``columns`` adds hidden columns of files, such as ``_metadata.file_path``, or ``version``.
        """
        now = state or self.state()
        chosen = {p for p in now.parts if where is None or where(partition_values(p))}
        of_version: dict[str, set[str]] = {}
        for p in sorted(chosen):
            for version in now.parts[p]:
                of_version.setdefault(version, set()).add(p)
        plain = [f"{self.path}/{p}" for p in of_version.pop("", ())]
        versions = []
        for version, parts in of_version.items():
            folder = f"{self.path}/version={version}"
            # a version that is used whole is read as one folder
            whole = len(parts) > 1 and parts == set(self._folders(f"version={version}"))
            versions += [folder] if whole else [f"{folder}/{p}" for p in sorted(parts)]
        frames = []
        for paths, version in ((plain, F.lit("")), (versions, F.col("version"))):
            if paths:
                rows = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
                more = [version.alias("version") if c == "version" else F.col(c) for c in columns]
                frames.append(rows.select(*self.schema.names, *more))
        if not frames:
            more = [F.lit(None).cast("string").alias(c.split(".")[-1]) for c in columns]
            return self.spark.createDataFrame([], self.schema).select("*", *more)
        return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])

    def read_newest(
        self, unique: Sequence[str], where: Callable[[Values], bool] | None = None, state: Commit | None = None
    ) -> DataFrame:
        """The rows, with only the newest version's one of those that agree in ``unique``.

        Each single version must be without repeats.  Partitions with one version are read as they are.
        """
        now = state or self.state()
        passes = where or (lambda values: True)
        several = {p for p, versions in now.parts.items() if len(versions) > 1}
        settled = Commit(now.number, {p: v for p, v in now.parts.items() if p not in several}, {})
        layered = Commit(now.number, {p: now.parts[p] for p in several}, {})
        rows = self.read(passes, settled)
        if not several:
            return rows
        newest = Window.partitionBy(*unique).orderBy(F.desc("version"))
        later = self.read(passes, layered, ["version"]).withColumn("_nth", F.row_number().over(newest)).where("_nth = 1")
        return rows.unionByName(later.drop("version", "_nth"))

    def compact(
        self, where: Callable[[Values], bool] | None = None, unique: Sequence[str] = (), files: int = 1
    ) -> list[str]:
        """Rewrite the partitions that pass ``where`` and have more than ``files`` files as one file each.

        With ``unique``, only the newest row of equal ones stays.  Returns the partitions rewritten.
        """
        now, held = self.state(), Counter()
        levels = "/".join(f"{k}=*" for k in self.keys)
        for pattern in (f"{levels}/*.parquet", f"version=*/{levels}/*.parquet"):
            for found in self._files.globStatus(self._at(pattern)) or []:
                parts = str(found.getPath()).removeprefix(str(self._files.makeQualified(self._at()))).strip("/").split("/")
                version = parts[0].removeprefix("version=") if len(parts) > len(self.keys) + 1 else ""
                held[version, "/".join(parts[-len(self.keys) - 1 : -1])] += 1
        chosen = [
            p for p, versions in now.parts.items()
            if sum(held[v, p] for v in versions) > files and (where is None or where(partition_values(p)))
        ]
        if chosen:
            part = Commit(now.number, {p: now.parts[p] for p in chosen}, {})
            rows = self.read_newest(unique, state=part) if unique else self.read(state=part)
            self.write(rows, replace=True, read_at=now, one_file=True)
        return chosen

    def unused_folders(self) -> list[str]:
        """Folders of versions that no partition uses any more; readers of older states may still be open."""
        used = {version for versions in self.state().parts.values() for version in versions}
        found = [f.getPath() for f in self._files.globStatus(self._at("version=*")) or []]
        return sorted(str(p) for p in found if p.getName().removeprefix("version=") not in used)
