"""Tables whose readers only ever see complete writes.

Every write goes to a fresh folder. Once Spark has committed that folder, a small file names the folders that
make up the table from then on; readers follow the newest such file. So a reader never sees half a write, a job
never overwrites what it reads, and a stopped write leaves a folder that nobody looks at.

A table is either replaced whole (part ``"all"``) or built from independent parts, such as one part per month for
resumable backfills. It takes one writer at a time.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WHOLE = "all"


class CommittedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 partition_by: tuple[str, ...] = (), part_column: str | None = None):
        """``part_column`` names the column whose value a part stands for, when parts
        are values of a data column (such as months); readers then keep, from each
        folder, only the rows of the parts it was committed for.

        Partitioned writes are rebalanced on the partition columns: each task writes few
        folders, small values share a task, and a large value is split over several."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = tuple(partition_by)
        self.part_column = part_column

    def write(self, df: DataFrame, part: str = WHOLE) -> str:
        """Write ``df`` as the new content of ``part`` and commit it; returns its folder."""
        return self.write_parts(df, [part])

    def write_parts(self, df: DataFrame, parts: list[str]) -> str:
        """Write ``df`` once as the new content of several parts and commit them together."""
        path = f"{self.root}/data/{parts[0]}/{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        df = df.select(*[f.name for f in self.schema.fields])
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        writer = df.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        self._commit(path, parts)
        return path

    def _files(self):
        """The versions' folder, the file system it is on, and the file names in it, oldest first."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_versions")
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
        return folder, files, sorted(n for n in names if n.endswith(".json"))

    def _commit(self, path: str, parts: list[str]) -> None:
        """Make ``path`` the content of ``parts``; the new version appears whole or not at all."""
        current = ({} if WHOLE in parts else self.committed()) | dict.fromkeys(parts, path)
        folder, files, names = self._files()
        number = int(names[-1].removesuffix(".json")) + 1 if names else 1
        new_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        draft, final = new_path(folder, f"{uuid.uuid4().hex}.draft"), new_path(folder, f"{number:09d}.json")
        out = files.create(draft, False)
        out.write(json.dumps(current).encode())
        out.close()
        if files.exists(final) or not files.rename(draft, final):
            raise RuntimeError(f"{self.root} was written by another job at the same time")

    def committed(self) -> dict[str, str]:
        """The folder currently holding each part.

        A write of the whole table supersedes all parts; parts written after it override their own values of
        ``part_column`` within it.
        """
        folder, files, names = self._files()
        if not names:
            return {}
        jvm = self.spark.sparkContext._jvm
        stream = files.open(jvm.org.apache.hadoop.fs.Path(folder, names[-1]))
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self) -> DataFrame:
        """The table as of its latest commits, read with its declared schema."""
        current = self.committed()
        if not current:
            return self.spark.createDataFrame([], self.schema)
        by_path: dict[str, list[str]] = {}
        for part, path in current.items():
            by_path.setdefault(path, []).append(part)
        overridden = [p for p in current if p != WHOLE]
        frames = []
        for path in sorted(by_path):
            frame = self.spark.read.schema(self.schema).parquet(path)
            parts = by_path[path]
            if self.part_column:
                col_type = self.schema[self.part_column].dataType
                if WHOLE in parts:
                    # The whole-table folder minus the values that later parts replaced.
                    later = [p for p in overridden if p not in parts]
                    if later:
                        frame = frame.where(~F.col(self.part_column).isin(
                            *[F.lit(p).cast(col_type) for p in later]))
                else:
                    frame = frame.where(F.col(self.part_column).isin(*[F.lit(p).cast(col_type) for p in parts]))
            frames.append(frame)
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out.select(*[f.name for f in self.schema.fields])

    def compact_singles(self, threshold: int) -> bool:
        """Merge folders holding one part each into one folder once there are ``threshold``.

        The merged folder is committed under all their part names, so readers see the same
        rows from fewer folders and a part's name stays recognisable. Folders merged before
        are left alone, so each compaction costs only the rows of the folders it merges.
        """
        by_path: dict[str, list[str]] = {}
        for part, path in self.committed().items():
            by_path.setdefault(path, []).append(part)
        singles = sorted(p for p, parts in by_path.items() if len(parts) == 1 and parts[0] != WHOLE)
        if len(singles) < threshold:
            return False
        frames = [self.spark.read.schema(self.schema).parquet(p) for p in singles]
        rows = frames[0]
        for f in frames[1:]:
            rows = rows.unionByName(f)
        self.write_parts(rows, [by_path[p][0] for p in singles])
        return True

    def adopt(self, path: str, part: str = WHOLE) -> None:
        """Commit an existing Parquet folder or file as the content of ``part``, without copying.

        Used to take over a table written elsewhere (such as a legacy export) as the
        first version; later writes never touch it.
        """
        self._commit(path, [part])
