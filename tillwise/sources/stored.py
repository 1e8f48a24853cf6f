"""Versioned Parquet result tables with atomic commits.

Each write creates a new data directory and then commits a small manifest that lists the
directories of the new version. Readers use the latest manifest, so an interrupted job leaves the
previous version readable, and no file is ever deleted or overwritten. A table supports only one
writer at a time.
"""

import uuid
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.ordering import get_latest_records
from tillwise.session import run_concurrently
from tillwise.sizing import IdFilter
from tillwise.sources import file_index
from tillwise.sources.files import Location

# Appended parts or upserted change sets are compacted when their count reaches this threshold.
MAX_FOLDERS = 16

# Keep files small because lookups read whole files.
ROWS_PER_FILE = 1_000_000


class Table:
    """A versioned table whose ``key`` and ``lookups`` are fixed by its first write.

    ``key`` lists the primary key columns (unique and non-null). ``lookups`` lists the integer
    columns used for filtered reads; they are indexed, and rows are clustered by the first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        lookups: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.lookups = list(lookups)

    @property
    def version(self) -> int:
        """The latest version number, or 0 if the table has never been written."""
        latest, step = 0, 1
        while step:
            if self._manifest_file(latest + step).exists():
                latest, step = latest + step, step * 2
            else:
                step //= 2
        return latest

    @property
    def progress(self) -> int:
        """The input offset (e.g. batch id) recorded by the last write, or -1 before the first."""
        return self._manifest()["progress"] if self.exists() else -1

    def exists(self) -> bool:
        return self._manifest_file(1).exists()

    def read(
        self, version: int | None = None, only: IdFilter | None = None
    ) -> DataFrame:
        """Read a snapshot of ``version`` (default: latest), unaffected by later writes.

        ``only`` filters rows by id before upserts are merged in. If its column is in ``lookups``,
        files without those ids are skipped.
        """
        return self._rows(self._manifest(version), only)

    def replace(self, rows: DataFrame, progress: int = -1) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the new snapshot."""
        manifest = {
            "version": self.version,
            "schema": rows.schema.jsonValue(),
            "key": self.key,
        }
        manifest.update(lookups=self.lookups, changes=[])
        manifest["parts"] = [self._write(rows, manifest)]
        self._commit(manifest, progress)
        return self._rows(manifest)

    def append(self, rows: DataFrame, progress: int = -1) -> None:
        """Append ``rows``. Their keys must never have existed in the table."""
        if not self.exists():
            self.replace(rows, progress)
            return
        manifest = self._manifest()
        manifest["parts"].append(self._write(rows, manifest))
        if len(manifest["parts"]) >= MAX_FOLDERS:
            self._fold_parts(manifest)
        self._commit(manifest, progress)

    def upsert(
        self, rows: DataFrame, deleted: DataFrame | None = None, progress: int = -1
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted``, writing only the changes."""
        if not self.exists():
            self.replace(rows, progress)
            return
        manifest = self._manifest()
        if not (key := manifest["key"]):
            raise ValueError(f"{self.path} has no key, so it cannot take upserts")
        changes = rows.withColumn("_deleted", F.lit(False))
        if deleted is not None:
            tombstones = deleted.select(*key, F.lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        changes = changes.withColumn("_version", F.lit(manifest["version"]))
        manifest["changes"].append(self._write(changes, manifest))
        if len(manifest["changes"]) >= MAX_FOLDERS:
            self._fold_changes(manifest)
        self._commit(manifest, progress)

    def live_folders(self) -> dict[str, list[str]]:
        """Return the ``parts`` and ``changes`` directories of the latest version.

        If there are no changes, any Parquet reader can read the table directly from the parts.
        """
        manifest = self._manifest()
        kinds = ("parts", "changes")
        return {
            kind: [f"{self.path}/{data_dir}" for data_dir in manifest[kind]]
            for kind in kinds
        }

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """Return the directories not referenced by the latest ``keep_versions`` versions.

        Only delete them while no job is writing to the table.
        """
        retained = map(self._manifest, range(self.version, 0, -1)[:keep_versions])
        referenced_dirs = {
            data_dir
            for manifest in retained
            for data_dir in manifest["parts"] + manifest["changes"]
        }
        all_dirs = (
            f"data/{name}"
            for name in Location(self.spark, f"{self.path}/data").children()
        )
        return [
            f"{self.path}/{data_dir}"
            for data_dir in all_dirs
            if data_dir not in referenced_dirs
        ]

    def _fold_parts(self, manifest: dict) -> None:
        """Compact the smaller half of the parts into one."""
        parts = sorted(manifest["parts"], key=self._size)
        n_to_compact = len(manifest["parts"]) // 2 + 1
        compacted = self._rows(
            {**manifest, "parts": parts[:n_to_compact], "changes": []}
        )
        manifest["parts"] = [*parts[n_to_compact:], self._write(compacted, manifest)]

    def _fold_changes(self, manifest: dict) -> None:
        """Compact the change sets, or rewrite the table once they reach half the parts' size."""
        change_bytes, base_bytes = (
            sum(map(self._size, manifest[kind])) for kind in ("changes", "parts")
        )
        if 2 * change_bytes < base_bytes:
            manifest["changes"] = [self._write(self._net_changes(manifest), manifest)]
        else:
            manifest.update(
                parts=[self._write(self._rows(manifest), manifest)], changes=[]
            )

    def _rows(self, manifest: dict, only: IdFilter | None = None) -> DataFrame:
        rows = self._scan(manifest, "parts", only)
        if not manifest["changes"]:
            return rows
        # An upsert can modify a non-key id, so only key filters can be pushed down to the changes.
        key_filter = only if only and only.column in manifest["key"] else None
        changes = self._net_changes(manifest, key_filter)
        upserted = changes.filter("NOT _deleted").select(rows.columns)
        unchanged = rows.join(changes, manifest["key"], "left_anti").select(
            rows.columns
        )
        upserted = only.apply(upserted) if only and not key_filter else upserted
        # Spark 4.1 can fail to join a union whose inputs are both partitioned by the join key.
        return unchanged.unionByName(upserted.hint("rebalance"))

    def _net_changes(self, manifest: dict, only: IdFilter | None = None) -> DataFrame:
        changes = self._scan(manifest, "changes", only)
        return (
            get_latest_records(changes, manifest["key"], "_version")
            if manifest["changes"][1:]
            else changes
        )

    def _scan(self, manifest: dict, kind: str, only: IdFilter | None) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        if kind == "changes":
            schema.add("_deleted", "boolean").add("_version", "integer")
        if only and only.column in manifest.get("lookups", ()):
            paths = file_index.find_matching_files(
                self.spark, self.path, manifest[kind], only
            )
        else:
            paths = [f"{self.path}/{data_dir}" for data_dir in manifest[kind]]
        rows = self.spark.read.schema(schema).parquet(*paths)
        return only.apply(rows) if only else rows

    def _write(self, rows: DataFrame, manifest: dict) -> str:
        """Write a new data directory, sorted by key within each file, and index its lookups."""
        data_dir = f"data/{uuid.uuid4().hex}"
        key = manifest["key"]
        lookups = manifest.get("lookups")
        rows = file_index.cluster_by_id(rows, lookups[0]) if lookups else rows
        rows = rows.sortWithinPartitions(key) if key else rows
        rows.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
            f"{self.path}/{data_dir}"
        )
        if lookups:
            written = self.spark.read.schema(rows.schema).parquet(
                f"{self.path}/{data_dir}"
            )
            file_index.write(written, self.path, data_dir, lookups)
        return data_dir

    def _size(self, data_dir: str) -> int:
        return Location(self.spark, f"{self.path}/{data_dir}").size()

    def _commit(self, manifest: dict, progress: int) -> None:
        next_manifest = {
            **manifest,
            "version": manifest["version"] + 1,
            "progress": progress,
        }
        self._manifest_file(next_manifest["version"]).create_json(next_manifest)

    def _manifest(self, version: int | None = None) -> dict:
        file = self._manifest_file(version or self.version)
        if not file.exists():
            raise FileNotFoundError(f"{self.path} has no version {version or 1}")
        return file.read_json()

    def _manifest_file(self, version: int) -> Location:
        return Location(self.spark, f"{self.path}/versions/{version:08d}.json")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return the new snapshot."""
    return Table(rows.sparkSession, path).replace(rows)


def store_all(
    results: Mapping[str, DataFrame], output_dir: str
) -> dict[str, DataFrame]:
    """Write the results concurrently, each to a table of the same name under ``output_dir``."""
    writes = (
        partial(store, rows, f"{output_dir}/{name}") for name, rows in results.items()
    )
    return dict(zip(results, run_concurrently(*writes)))
