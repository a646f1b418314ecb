"""Upserts into partitioned Parquet, for clusters without a table format that supports ``MERGE``."""

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from gridweek.storage.paths import Location, OwnFolder
from gridweek.storage.versions import (
    begin_version,
    commit_version,
    get_current_version,
    list_version_folders,
    version_number,
)

_PARTITION_COLUMN = "part"

Transform = Callable[[DataFrame], DataFrame]


def series_bucket_expr(num_buckets: int) -> str:
    """Return a SQL expression that hash-partitions series into a fixed number of buckets."""
    return f"pmod(xxhash64(item_id), {num_buckets})"


def period_bucket_expr(period_expr: str, num_buckets: int) -> str:
    """Return a SQL expression that partitions by calendar period, then by series hash bucket."""
    return f"concat_ws('-', {period_expr}, {series_bucket_expr(num_buckets)})"


@dataclass(frozen=True)
class ChangeSet:
    """The result of a merge: an increasing version number, the combined rows written, and the affected partitions."""

    number: int
    rows: DataFrame
    partitions: set[str]


class MergeOnReadTable:
    """A single-writer table. Each merge appends its rows as a new layer, and layers are combined at read time.

    Each change is committed atomically as a version whose manifest lists the layers of every partition.
    When a partition exceeds ``max_layers``, its newest layers are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        partition_by: str,
        combine_fn: Transform,
        max_layers: int = 8,
    ):
        """``partition_by`` is a low-cardinality SQL expression whose values are non-null and valid as folder names.

        ``combine_fn`` reduces rows to one per key and must be associative. If it also ignores order and
        duplicates, as ``max`` and ``min`` do, then merges are idempotent.
        """
        self._spark = spark
        self._root = Location(spark, folder)
        self._partition_by = partition_by
        self._combine = combine_fn
        self._max_layers = max_layers
        self._own_versions: list[OwnFolder] = []

    def exists(self) -> bool:
        return get_current_version(self._root) is not None

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: Transform = lambda df: df,
    ) -> DataFrame:
        """Read the current rows of all or the given partitions. ``key_filter`` may drop whole keys before combining."""
        if not self.exists():
            raise FileNotFoundError(
                f"Nothing has been written to {self._root.path} yet"
            )
        selected = {
            name: versions
            for name, versions in self._layers().items()
            if partitions is None or name in partitions
        }
        multi_layer = {
            name: versions for name, versions in selected.items() if len(versions) > 1
        }
        single_layer_df = key_filter(
            self._scan(
                {
                    name: versions
                    for name, versions in selected.items()
                    if name not in multi_layer
                }
            )
        )
        return (
            single_layer_df.unionByName(
                self._combine(key_filter(self._scan(multi_layer)))
            )
            if multi_layer
            else single_layer_df
        )

    def merge(self, df: DataFrame, combined: bool = False) -> ChangeSet:
        """Upsert ``df`` into the table. Set ``combined`` if it already has at most one row per key."""
        previous_layers = self._layers()
        layer, partitions = self._add_layer(df if combined else self._combine(df), {})
        layers = self._layers().items()
        to_compact = {
            name: self._worth_compacting(name, versions)
            for name, versions in layers
            if len(versions) > self._max_layers
        }
        if to_compact:
            self._add_layer(self._combine(self._scan(to_compact)), to_compact)
        live_versions = {
            layer.name,
            self._own_versions[-1].name,
            *_names(self._layers()),
        }
        self._remove_own_versions(keep={*live_versions, *_names(previous_layers)})
        return ChangeSet(
            version_number(layer),
            self._scan(dict.fromkeys(partitions, [layer.name])),
            partitions,
        )

    def unused_folders(self) -> list[str]:
        """List older version folders that are no longer referenced. Those from earlier runs need manual deletion."""
        current_version = get_current_version(self._root)
        live_versions = set(_names(self._layers()))
        older_folders = (
            folder
            for folder in list_version_folders(self._root)
            if current_version and folder.name < current_version.folder.name
        )
        return [
            folder.path for folder in older_folders if folder.name not in live_versions
        ]

    def _add_layer(
        self, df: DataFrame, replaced_layers: Mapping[str, list[str]]
    ) -> tuple[Location, set[str]]:
        layers = self._layers()
        version_folder = begin_version(self._root)
        self._own_versions.append(version_folder)
        # Rebalance to avoid many small files and to split large partitions across tasks.
        partitioned_df = df.withColumn(
            _PARTITION_COLUMN, expr(self._partition_by)
        ).hint("rebalance", _PARTITION_COLUMN)
        partitioned_df.write.partitionBy(_PARTITION_COLUMN).parquet(
            (version_folder / "rows").path
        )

        written_partitions = {
            name.partition("=")[2]
            for name in (version_folder / "rows").names(f"{_PARTITION_COLUMN}=")
        }
        layers |= {
            name: layers[name][: -len(replaced)]
            for name, replaced in replaced_layers.items()
        }
        layers |= {
            name: [*layers.get(name, []), version_folder.name]
            for name in sorted(written_partitions)
        }
        commit_version(
            version_folder,
            {
                "schema": df.schema.toDDL(),
                "partition_by": self._partition_by,
                "layers": layers,
            },
        )
        return version_folder, written_partitions

    def _worth_compacting(self, partition: str, layers: list[str]) -> list[str]:
        """Select layers for size-tiered compaction, starting at the oldest no larger than all newer ones combined.

        This limits write amplification by rewriting a row only as its layer doubles. Falls back to the newest two.
        """
        sizes = [self._folder(partition, layer).size() for layer in layers]
        candidate_indices = (
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        )
        return layers[next(candidate_indices, len(layers) - 2) :]

    def _scan(self, layers: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            self._folder(partition, layer).path
            for partition, versions in layers.items()
            for layer in versions
        ]
        return self._spark.read.schema(
            get_current_version(self._root).manifest["schema"]
        ).parquet(*paths)

    def _folder(self, partition: str, layer: str) -> Location:
        return self._root / layer / "rows" / f"{_PARTITION_COLUMN}={partition}"

    def _layers(self) -> dict[str, list[str]]:
        """Map each partition to the versions that contain its rows, oldest first."""
        version = get_current_version(self._root)
        if version is None:
            return {}
        if version.manifest["partition_by"] != self._partition_by:
            raise ValueError(
                f"{self._root.path} is partitioned by {version.manifest['partition_by']}"
            )
        return version.manifest["layers"]

    def _remove_own_versions(self, keep: Collection[str]) -> None:
        """Delete superseded versions created by this writer. The previous snapshot is retained for active readers."""
        for version in [
            version for version in self._own_versions if version.name not in keep
        ]:
            version.remove()
            self._own_versions.remove(version)


def _names(layers: Mapping[str, list[str]]) -> Iterable[str]:
    return (layer for versions in layers.values() for layer in versions)
