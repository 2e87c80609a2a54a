"""Manifest-based Parquet tables with crash-safe upserts.

A job cannot overwrite plain Parquet that it is also reading, and a crash mid-write would lose the existing
rows. Each commit therefore writes the affected partitions to a new directory, and only then adds a versioned
manifest that maps every partition to its directory. Readers use the latest manifest. Concurrent writers are
not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from segmentry.operators.joins import get_latest_per_key
from segmentry.operators.materialize import collect_small
from segmentry.operators.reshape import select_columns
from segmentry.sources import files

MAX_LAYERS = 16

_MANIFESTS_DIR = "manifests"


def hash_partition_id(column: str, n_partitions: int) -> Column:
    """Assign each row to one of ``n_partitions`` partitions by hashing ``column``."""
    return pmod(xxhash64(column), lit(n_partitions))


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    applied: list[str] = field(default_factory=list)

    @property
    def name(self) -> str:
        return files.child(_MANIFESTS_DIR, f"{self.version:012d}.json")

    def needs(self) -> set[str]:
        """Return the paths this version references: its manifest file and the directories holding its partitions."""
        return {
            self.name,
            *(partition_dir.partition("/")[0] for partition_dir in self.parts.values()),
        }


class StoredTable:
    """A copy-on-write table at ``path``, empty until the first write.

    ``part`` is an integer partition expression, and a merge rewrites only the partitions that receive rows. It
    must depend only on key columns and must not change for the lifetime of the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: Column | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._part = lit(0) if part is None else part
        self._written_here: set[str] = set()

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._scan(self._current().parts.values())

    def applied(self) -> set[str]:
        """Return the names of the deliveries merged so far."""
        return set(self._current().applied)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._commit(self._current(), self._write(df), applied=[])

    def merge(
        self,
        df: DataFrame,
        keys: Sequence[str],
        version: Sequence[str],
        delivery: str | None = None,
    ) -> None:
        """Upsert by ``keys``: insert new keys, and replace the entire stored row if the new ``version`` is greater.

        Merges are idempotent and order-independent. ``delivery`` is recorded in the same commit as the data,
        so a restarted load can skip it.
        """
        manifest = self._current()
        df = select_columns(df, self._schema.names)
        if manifest.parts:
            affected_parts = collect_small(
                df.select(self._part.cast("string")).distinct(), "parts in one table"
            )
            df = df.unionByName(
                self._scan(
                    manifest.parts[part]
                    for (part,) in affected_parts
                    if part in manifest.parts
                )
            )
        written_parts = self._write(get_latest_per_key(df, keys, version))
        self._commit(
            manifest,
            manifest.parts | written_parts,
            sorted({*manifest.applied, delivery} - {None}),
        )

    def _current(self) -> _Manifest:
        manifest_dir = files.child(self._path, _MANIFESTS_DIR)
        names = (
            files.list_dir(self._spark, manifest_dir)
            if files.exists(self._spark, manifest_dir)
            else []
        )
        latest = max((name for name in names if name.endswith(".json")), default=None)
        return (
            _Manifest(**files.read_json(self._spark, files.child(manifest_dir, latest)))
            if latest
            else _Manifest()
        )

    def _scan(self, partition_dirs: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(files.child(self._path, name) for name in partition_dirs)
        )

    def _write(self, df: DataFrame) -> dict[str, str]:
        """Stage ``df`` in a new, uncommitted directory and return the directory of each partition written."""
        change_dir = f"change-{uuid.uuid4().hex}"
        self._written_here.add(change_dir)
        partitioned_df = select_columns(df, self._schema.names).withColumn(
            "part", self._part
        )
        partitioned_df.write.partitionBy("part").parquet(
            files.child(self._path, change_dir)
        )
        names = files.list_dir(self._spark, files.child(self._path, change_dir))
        return {
            name.removeprefix("part="): files.child(change_dir, name)
            for name in names
            if name.startswith("part=")
        }

    def _commit(
        self, old_manifest: _Manifest, parts: dict[str, str], applied: list[str]
    ) -> None:
        """Publish a manifest and delete this writer's obsolete files. The previous version is kept for its readers."""
        new_manifest = _Manifest(old_manifest.version + 1, parts, applied)
        files.write_json(
            self._spark,
            files.child(self._path, new_manifest.name),
            asdict(new_manifest),
        )
        self._written_here.add(new_manifest.name)
        for name in self._written_here - old_manifest.needs() - new_manifest.needs():
            files.delete_temp_dir(self._spark, files.child(self._path, name))
            self._written_here.remove(name)


class MergeOnReadTable(StoredTable):
    """A table with one row per key, optimized for frequent small upserts spread across the key space.

    Each upsert is written as a separate layer, and reads deduplicate to the greatest ``version`` per key. At
    ``MAX_LAYERS``, the newest layers are compacted, going back until every layer is larger than all newer ones
    combined. This limits write amplification: old rows are rewritten only after about as many new ones arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str],
    ):
        super().__init__(spark, path, schema)
        self._keys = keys
        self._version = version

    def read(self) -> DataFrame:
        """Read the latest row for each key as of the latest commit."""
        return get_latest_per_key(super().read(), self._keys, self._version)

    def upsert(self, df: DataFrame) -> None:
        """Upsert ``df``, compacting layers if needed. Upserts are idempotent and order-independent."""
        manifest = self._current()
        layers = list(manifest.parts.values())
        compaction_start = self._n_untouched(layers)
        df = select_columns(df, self._schema.names).unionByName(
            self._scan(layers[compaction_start:])
        )
        layers[compaction_start:] = self._write(
            get_latest_per_key(df, self._keys, self._version)
        ).values()
        self._commit(
            manifest,
            {str(index): layer_dir for index, layer_dir in enumerate(layers)},
            manifest.applied,
        )

    def _n_untouched(self, layers: Sequence[str]) -> int:
        if len(layers) < MAX_LAYERS:
            return len(layers)
        sizes = [
            files.size(self._spark, files.child(self._path, layer_dir))
            for layer_dir in layers
        ]
        return next(
            (
                index
                for index, size in enumerate(sizes)
                if size <= sum(sizes[index + 1 :])
            ),
            len(layers) - 1,
        )
