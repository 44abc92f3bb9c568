"""A versioned Parquet table that supports batch and streaming upserts without a full rewrite."""

from collections.abc import Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from locusrank.plans.joins import lookup, union_all, with_group_aggregates
from locusrank.plans.sieve import split_by_bloom_filter
from locusrank.sources import files

_FINISHED = "_FINISHED"
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_FOLDED = "folded"
_METADATA_COLUMNS = ("_deleted", "_version")


class StaleTableError(RuntimeError):
    """Raised when an existing table was built from different inputs or rules than the current run."""


class _Version(NamedTuple):
    number: int
    kind: str
    path: str


class VersionedTable:
    """A merge-on-read table stored as a snapshot plus numbered change sets, each in its own directory.

    An update writes only the rows for the affected keys. A version is committed once its marker file exists, and
    nothing is overwritten, so an interrupted update leaves the table unchanged. Writing an already committed
    version is a no-op, which makes replaying a micro-batch idempotent. Concurrent writers are not supported.

    Every ``fold_every`` updates, the changes are compacted into one change set, or into a new snapshot once they reach
    half the size of the current one.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], fold_every: int = 10
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.fold_every = fold_every

    def version(self) -> int:
        """Return the latest committed version number, or -1 if there is none."""
        return max((v.number for v in self._live_versions()), default=-1)

    def exists(self) -> bool:
        return self.version() >= 0

    def read(self, version: int | None = None, sifted: bool = False) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        ``sifted`` first materializes a Bloom filter of the changed keys as a scratch table. Rows that it rules out
        skip the shuffle, which helps when the snapshot is large and there are few changes.
        """
        versions = self._live_versions(version)
        if not versions:
            raise FileNotFoundError(f"{self.path} holds no finished version")
        snapshot, *change_versions = versions
        df = self.spark.read.parquet(snapshot.path)
        if change_versions:
            changes = self._changes(df, change_versions)
            latest_changes = (
                self._newest(changes) if len(change_versions) > 1 else changes
            )
            possibly_changed, *unchanged = (
                split_by_bloom_filter(df, changes.select(*self.keys))
                if sifted
                else (df,)
            )
            upserts = latest_changes.filter("NOT _deleted").drop(*_METADATA_COLUMNS)
            df = union_all(
                [self._without_keys_of(changes, possibly_changed), upserts, *unchanged]
            )
        return df

    def create(self, df: DataFrame, fingerprint: str = "") -> None:
        """Write ``df`` as version 0. If the table already exists, verify that its fingerprint matches instead.

        ``fingerprint`` is the :func:`~locusrank.sources.files.fingerprint` of everything later updates assume is fixed.
        """
        marker = f"_MADE_FROM_{fingerprint}"
        if not self.exists():
            self._commit(df, 0, _SNAPSHOT, marker)
        elif not any(
            files.exists(self.spark, f"{initial.path}/{marker}")
            for initial in self._live_versions(0)
        ):
            raise StaleTableError(
                f"{self.path} was made from other inputs or rules; choose a new output location"
            )

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Insert or replace all rows for the keys in ``df``, and delete the keys that appear only in ``deleted``."""
        versions = self._live_versions()
        latest_version = versions[-1].number if versions else -1
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        changes = df.withColumn("_deleted", lit(False))
        if deleted is not None:
            changes = union_all(
                [changes, deleted.select(*self.keys, lit(True).alias("_deleted"))]
            )
        if not versions:
            self._commit(df, version, _SNAPSHOT)
        elif len(versions) < self.fold_every:
            self._commit(changes, version, _CHANGES)
        else:
            snapshot_bytes, *change_bytes = (
                files.size(self.spark, v.path) for v in versions
            )
            if 2 * sum(change_bytes) >= snapshot_bytes:
                self._commit(
                    self._without_keys_of(changes, self.read()).unionByName(df),
                    version,
                    _SNAPSHOT,
                )
            else:
                prior_changes = self._newest(
                    self._changes(
                        self.spark.read.parquet(versions[0].path), versions[1:]
                    )
                )
                prior_changes = self._without_keys_of(
                    changes, prior_changes.drop("_version")
                )
                self._commit(prior_changes.unionByName(changes), version, _FOLDED)

    def _changes(self, snapshot: DataFrame, versions: Sequence[_Version]) -> DataFrame:
        reader = self.spark.read.schema(
            snapshot.withColumn("_deleted", lit(False)).schema
        )
        return union_all(
            reader.parquet(v.path).withColumn("_version", lit(v.number))
            for v in versions
        )

    def _newest(self, changes: DataFrame) -> DataFrame:
        with_max_version = with_group_aggregates(
            changes, self.keys, _newest=F.max("_version")
        )
        return with_max_version.filter("_version = _newest").drop("_newest")

    def _without_keys_of(self, changes: DataFrame, df: DataFrame) -> DataFrame:
        return lookup(df, changes.select(*self.keys).distinct(), self.keys, "anti")

    def _commit(self, df: DataFrame, version: int, kind: str, *markers: str) -> None:
        version_dir = f"{self.path}/{version:010d}-{kind}-{uuid4().hex[:8]}"
        df.write.parquet(version_dir)
        for marker in (*markers, _FINISHED):
            files.touch(self.spark, f"{version_dir}/{marker}")

    def _live_versions(self, max_version: int | None = None) -> list[_Version]:
        """List the latest committed snapshot and later commits not superseded by compaction, oldest first."""
        live_versions = []
        for version_dir in sorted(
            files.glob_entries(self.spark, f"{self.path}/[0-9]*-*-*"), reverse=True
        ):
            number, kind, _ = version_dir.name.split("-")
            is_superseded = (
                live_versions
                and live_versions[-1].kind == _FOLDED
                and kind != _SNAPSHOT
            )
            if is_superseded or (max_version is not None and int(number) > max_version):
                continue
            if files.exists(self.spark, f"{version_dir.path}/{_FINISHED}"):
                live_versions.append(_Version(int(number), kind, version_dir.path))
                if kind == _SNAPSHOT:
                    break
        return live_versions[::-1]
