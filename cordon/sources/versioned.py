"""A partitioned Parquet table with atomic updates.

Overwriting partitions in place deletes before it renames, so a failure in between loses data. Instead, each update is
written to a new folder and committed by listing it in a small manifest. Old folders are retained for readers that
are still using them. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, collect_set

from cordon.operators.rows import null_safe_anti_join
from cordon.schemas import to_ddl
from cordon.session import cached
from cordon.sources.filesystem import Folder

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "500"}


class _Manifest(NamedTuple):
    version: int = 0
    last_batch: int = -1
    folders: Sequence[str] = ()


class VersionedTable:
    """A table with the given ``schema``, partitioned by a low-cardinality column, such as a month.

    Pass the streaming ``batch`` ID to make an update idempotent; batches that are already committed are skipped.
    With ``cluster_rows``, rows are rebalanced by the partition column before writing, which keeps the file count
    low while still splitting large partitions across tasks. With ``sort_by``, files are sorted by that column
    and written with small Parquet pages, so that a filter on it skips most of a partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: Mapping[str, str],
        partition_by: str,
        cluster_rows: bool = True,
        sort_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.layout = dict(schema)
        self.partition_by = partition_by
        self.cluster_rows = cluster_rows
        self.sort_by = sort_by
        self._newest = _Manifest()

    @property
    def version(self) -> int:
        """The number of committed updates."""
        return self._manifest().version

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later updates."""
        return self._read(self._manifest().folders)

    def partitions(self, values: Iterable[str | None]) -> DataFrame:
        """Read the partitions with these values, given as strings, without listing any other folder."""
        partition_names = {
            f"{self.partition_by}={value or _NULL_PARTITION}" for value in values
        }
        return self._read(
            [
                name
                for name in self._manifest().folders
                if unquote(name.rpartition("/")[2]) in partition_names
            ]
        )

    def partitions_of(self, df: DataFrame) -> DataFrame:
        """Read only the partitions whose values appear in ``df``."""
        partition_col = col(self.partition_by)
        # Collect values as strings, because bad timestamps can fall outside Python's date range.
        values, has_null = df.agg(
            collect_set(partition_col).cast("array<string>"),
            bool_or(partition_col.isNull()),
        ).first()
        return self.partitions([*values, None] if has_null else values)

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append ``df`` to the table."""
        self._commit(df, batch, replace=False)

    def replace_partitions(self, df: DataFrame, batch: int | None = None) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self._commit(df, batch, replace=True)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], batch: int | None = None
    ) -> None:
        """Insert ``df``, replacing existing rows with the same keys. The keys must determine the partition."""
        with cached(df.select(*self.layout)) as df:
            self.replace_partitions(
                null_safe_anti_join(self.partitions_of(df), df, keys).unionByName(df),
                batch,
            )

    def unused_folders(self) -> list[str]:
        """List folders left by overwrites and failed updates. They are safe to delete while nothing reads or writes."""
        update_dirs = [f"data/{update}" for update in self.folder.names("data")]
        partition_dirs = {
            f"{update}/{partition}"
            for update in update_dirs
            for partition in self.folder.names(update)
        }
        return [
            self.folder.path(folder)
            for folder in sorted(partition_dirs - set(self._manifest().folders))
        ]

    def _read(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(self.layout))
        if folders:
            reader = reader.option("basePath", self.folder.path("data"))
        return reader.parquet(*map(self.folder.path, folders)).select(*self.layout)

    def _manifest(self) -> _Manifest:
        """Find the latest manifest by exponential search from the cached one. Contiguous versions avoid a listing."""
        version, step = self._newest.version, 1
        while step:
            if self.folder.exists(_manifest_name(version + step)):
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._newest.version:
            self._newest = _Manifest(
                **json.loads(self.folder.read_text(_manifest_name(version)))
            )
        return self._newest

    def _commit(self, df: DataFrame, batch: int | None, replace: bool) -> None:
        current = self._manifest()
        if batch is not None and batch <= current.last_batch:
            return
        attempt_id = f"v{current.version + 1}-{uuid.uuid4().hex}"
        target_dir = f"data/update={attempt_id}"
        self._write(df, target_dir)
        new_partitions = self.folder.names(target_dir)
        if not new_partitions:
            return
        retained_dirs = [
            folder
            for folder in current.folders
            if not (replace and folder.rpartition("/")[2] in new_partitions)
        ]
        manifest = _Manifest(
            version=current.version + 1,
            last_batch=current.last_batch if batch is None else batch,
            folders=retained_dirs
            + [f"{target_dir}/{partition}" for partition in new_partitions],
        )
        self.folder.write_text(
            f"manifests/_{attempt_id}", json.dumps(manifest._asdict())
        )
        self.folder.rename(f"manifests/_{attempt_id}", _manifest_name(manifest.version))

    def _write(self, df: DataFrame, target_dir: str) -> None:
        # Union onto an empty DataFrame to write in the table's session; a stream's session disables adaptive execution.
        typed_df = df.select(
            *[col(name).cast(sql_type) for name, sql_type in self.layout.items()]
        )
        df = self._read([]).unionByName(typed_df)
        if self.cluster_rows:
            df = df.hint("rebalance", self.partition_by)
        if self.sort_by:
            df = df.sortWithinPartitions(self.partition_by, self.sort_by)
        options = _SMALL_PAGE_OPTIONS if self.sort_by else {}
        df.write.options(**options).partitionBy(self.partition_by).parquet(
            self.folder.path(target_dir)
        )


def _manifest_name(version: int) -> str:
    return f"manifests/{version:010d}.json"
