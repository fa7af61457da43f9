"""A table kept as immutable versions with an atomic publish step.

Each commit writes the table's rows, plus a small log of what has been
applied to it (batch ids, file paths), into a fresh attempt folder. The
version becomes visible only when a commit marker ``_commits/<version>``
naming that folder is created, and marker creation is exclusive, so:

* readers see either the old or the new version, never a half-written one;
* a writer that stops before its marker leaves an unreferenced folder and
  no visible change, so rerunning it is safe;
* two writers racing for the same version cannot both win.

Storing the applied log inside the same commit is what makes "apply each
input exactly once" hold across reruns and restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lextally.sources import hadoop_fs


class ConcurrentCommitError(RuntimeError):
    """Another writer published the version this writer was preparing."""


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def versions(self) -> list[int]:
        return sorted(int(n) for n in hadoop_fs.list_names(self.spark, self._commit_dir()) if n.isdigit())

    def current_version(self) -> int | None:
        v = self.versions()
        return v[-1] if v else None

    def _attempt(self, version: int | None) -> str:
        if version is None:
            version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"table {self.root} has no committed version")
        name = hadoop_fs.read_small(self.spark, f"{self._commit_dir()}/{version:020d}").strip()
        return f"{self.root}/{name}"

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of ``version`` (default: the latest committed one)."""
        return self.spark.read.parquet(f"{self._attempt(version)}/data")

    def read_log(self, version: int | None = None) -> DataFrame:
        """Applied log of ``version`` (default: the latest committed one)."""
        return self.spark.read.parquet(f"{self._attempt(version)}/log")

    def commit(self, data: DataFrame, log: DataFrame, expected: int | None = None) -> int:
        """Write ``data`` and ``log`` and publish them as the next version.

        ``expected`` is the version the new rows were computed from; the
        commit fails with :class:`ConcurrentCommitError` if another version
        was published meanwhile."""
        base = self.current_version() if expected is None else expected
        version = (base or 0) + 1
        name = f"attempt-{uuid.uuid4().hex}"
        folder = f"{self.root}/{name}"
        data.write.mode("errorifexists").parquet(f"{folder}/data")
        log.write.mode("errorifexists").parquet(f"{folder}/log")
        if not hadoop_fs.create_exclusive(self.spark, f"{self._commit_dir()}/{version:020d}", name):
            raise ConcurrentCommitError(f"version {version} of {self.root} was published by another writer")
        return version
