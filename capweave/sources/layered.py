"""Merge-on-read tables built from small appended layers that are periodically compacted.

Each change writes only its own rows and creates a new version. A version is a list of layers in a
commit log, so it is published atomically and remains readable after later writes.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from capweave.functions.bloom import might_match
from capweave.functions.columns import ColumnOrName, as_column
from capweave.functions.series import before
from capweave.sources import layers as layer_files
from capweave.sources.commits import CommitLog, CommitMetadata
from capweave.sources.layers import PART, Layer
from capweave.sources.tables import literal_table

MAX_ROWS_PER_FILE = 2_000_000
# The number of similarly sized layers that triggers compaction.
FAN_IN = 8
# Lookups split the key range into a few bins (cells) per stored file, within these bounds.
FEWEST_CELLS = 1 << 12
CELLS_PER_FILE = 4
MOST_CELLS = 1 << 18

# Reduces rows that share the given key columns. It must be commutative and associative: the result
# cannot depend on row order or on whether some rows were already reduced.
MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]


@dataclass(frozen=True)
class Snapshot:
    """A table version: its layers, the layer it ``added``, and whether it was a full overwrite."""

    version: int = -1
    label: Any = None
    layers: tuple[Layer, ...] = ()
    added: Layer | None = None
    afresh: bool = True

    @classmethod
    def of(cls, metadata: CommitMetadata | None) -> Snapshot:
        """Build a snapshot from commit metadata, or an empty snapshot if there is none."""
        if metadata is None:
            return cls()
        layers = tuple(Layer(*fields) for fields in metadata["layers"])
        return cls(
            **metadata
            | {
                "layers": layers,
                "added": metadata["added"] and Layer(*metadata["added"]),
            }
        )


def layered_path(folder: str, name: str) -> str:
    """Return the path of the named layered table within a folder."""
    return f"{str(folder).rstrip('/')}/{name}.layers"


class LayeredTable:
    """A table that reduces rows sharing a ``key`` with ``merge``, or keeps all rows without it.

    Keys must not be null. The first key column is used for file skipping and must be an integer,
    date or timestamp without time zone.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        merge: MergeFunction | None = None,
        file_rows: int = MAX_ROWS_PER_FILE,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.merge = merge
        self.file_rows = file_rows
        self.log = CommitLog(spark, path)

    def exists(self) -> bool:
        """Return True if at least one version has been committed."""
        return len(self.log) > 0

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return a version's snapshot as of its last compaction. Defaults to the latest version."""
        if version is None:
            return Snapshot.of(self.log.latest())
        next_index = bisect_right(
            self.log, version, key=lambda metadata: metadata["version"]
        )
        if (
            not next_index
            or (snapshot := Snapshot.of(self.log[next_index - 1])).version != version
        ):
            raise LookupError(f"{self.log.path} has no version {version}")
        return snapshot

    def read(self, version: int | None = None) -> DataFrame:
        """Read a version, by default the latest. The result is empty before the first commit."""
        return self._merged(self.snapshot(version).layers)

    def without_stored(self, rows: DataFrame) -> DataFrame:
        """Return distinct rows whose key is not in the table. Rows sharing a key must be identical.

        Only files whose range covers an incoming integer key are read, so a late duplicate costs
        one file scan rather than a scan of everything written since.
        """
        layers = self.snapshot().layers
        leading_field = self.schema[self.key[0]]
        if not layers:
            return rows.distinct()
        target_bins = CELLS_PER_FILE * sum(layer.files for layer in layers)
        n_bins = min(max(target_bins, FEWEST_CELLS), MOST_CELLS)
        ranges = layer_files.occupied_ranges(
            rows, leading_field.name, layer_files.covering_range(layers), n_bins
        )
        pruned_df = self._open(layer_files.prune_files(self.log, layers, ranges))
        stored_keys_df = pruned_df.filter(
            layer_files.build_range_filter(leading_field, ranges)
        ).select(*self.key)
        return (
            rows.distinct()
            .join(stored_keys_df, self.key, "left_anti")
            .select(*rows.columns)
        )

    def stage(self, rows: DataFrame) -> Layer | None:
        """Write a layer that is invisible to readers until ``commit``. Return None if empty."""
        return self.stage_parts(rows, F.lit(0)).get(0)

    def stage_parts(
        self, rows: DataFrame, partition_col: ColumnOrName
    ) -> dict[int, Layer]:
        """Stage one layer per integer value of ``partition_col``, in a single pass."""
        tagged_df = rows.select(
            *self.schema.names, as_column(partition_col).cast("long").alias(PART)
        )
        merged_df = (
            self.merge(tagged_df, [PART, *self.key]) if self.merge else tagged_df
        )
        return self._write(merged_df)

    def commit(
        self, layer: Layer | None, label: Any = None, afresh: bool = False
    ) -> None:
        """Commit a new version that appends the layer, or overwrites the table if ``afresh``.

        ``label`` records the writer's progress and carries over until the next label or overwrite.
        """

        def update_snapshot(latest: Snapshot) -> Snapshot:
            base = Snapshot() if afresh else latest
            layers = (*base.layers, layer) if layer else base.layers
            next_label = base.label if label is None else label
            return Snapshot(latest.version + 1, next_label, layers, layer, afresh)

        self._change(update_snapshot)

    def append(self, rows: DataFrame, label: Any = None) -> None:
        """Append rows as a new version, then compact if needed. Empty input is a no-op."""
        if layer := self.stage(rows):
            self.commit(layer, label)
            self._compact(select_layers_to_compact(self.snapshot().layers))

    def replace(self, rows: DataFrame, label: Any = None) -> None:
        """Overwrite the table with a new version. The rows may be derived from the table itself.

        They must already be merged: the merge step is skipped to avoid a full-table shuffle.
        """
        self.commit(
            self._write(rows.withColumn(PART, F.lit(0))).get(0), label, afresh=True
        )

    def compact(self) -> None:
        """Rewrite the latest version as one layer, preserving its number and every version's rows.

        Concurrent appends are safe. If one layer holds most of the rows, those whose keys are in no
        other layer are copied in their existing order; only the rest are shuffled and sorted.
        """
        self._compact(self.snapshot().layers)

    def obsolete_folders(self, oldest_version: int | None = None) -> list[str]:
        """List folders unused from ``oldest_version`` onward. Delete them only between writes."""
        latest = self.snapshot()
        earlier_versions = (
            () if oldest_version is None else range(oldest_version, latest.version)
        )
        retained = [*map(self.snapshot, earlier_versions), latest]
        live_layers = (
            layer
            for snapshot in retained
            for layer in (*snapshot.layers, snapshot.added)
            if layer
        )
        return self.log.folders_besides(layer.folder for layer in live_layers)

    def _compact(self, layers: Sequence[Layer]) -> None:
        if len(layers) < 2:
            return
        base, *deltas = sorted(layers, key=lambda layer: -layer.rows)
        if self.merge and base.rows > sum(layer.rows for layer in deltas):
            untouched_df, merged_df = self._merge_touched(base, deltas)
        else:
            untouched_df = None
            merged_df = self._merged(layers)
        compacted_layers = self._write(
            merged_df.withColumn(PART, F.lit(0)), untouched_df
        ).values()

        def update_snapshot(latest: Snapshot) -> Snapshot:
            if not set(layers) <= set(latest.layers):
                return latest
            start = latest.layers.index(layers[0])
            newer_layers = (
                layer for layer in latest.layers[start:] if layer not in layers
            )
            return replace(
                latest,
                layers=(*latest.layers[:start], *compacted_layers, *newer_layers),
            )

        self._change(update_snapshot)

    def _change(self, update_snapshot: Callable[[Snapshot], Snapshot]) -> None:
        self.log.commit(lambda metadata: asdict(update_snapshot(Snapshot.of(metadata))))

    def _write(
        self, rows: DataFrame, presorted_df: DataFrame | None = None
    ) -> dict[int, Layer]:
        typed_columns = (
            F.col(field.name).cast(field.dataType) for field in self.schema
        )
        rows = rows.select(*typed_columns, F.col(PART).cast("long"))
        return layer_files.write_layers(
            self.log, rows, self.key, self.file_rows, presorted_df
        )

    def _merged(self, layers: Sequence[Layer]) -> DataFrame:
        if self.merge is None or len(layers) < 2:
            return self._scan(layers)
        base, *deltas = sorted(layers, key=lambda layer: -layer.rows)
        untouched_df, merged_df = self._merge_touched(base, deltas)
        return untouched_df.unionByName(merged_df)

    def _merge_touched(
        self, base: Layer, deltas: Sequence[Layer]
    ) -> tuple[DataFrame, DataFrame]:
        """Return the ``base`` rows that need no merging, and the merged result of all other rows."""
        untouched_df, touched_df = self._split(base, deltas)
        return untouched_df, self.merge(touched_df.union(self._scan(deltas)), self.key)

    def _split(
        self, base: Layer, deltas: Sequence[Layer]
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``base`` into keys definitely not in ``deltas`` (no shuffle needed) and the rest."""
        is_touched = self._touched_by(deltas)
        base_df = self._scan([base])
        return base_df.filter(~is_touched), base_df.filter(is_touched)

    def _touched_by(self, layers: Sequence[Layer]) -> Column:
        """Build a predicate that matches every key in these layers, with few false positives."""
        keys_df = self._scan(layers).select(*self.key)
        n_keys = sum(layer.rows for layer in layers)
        in_range = layer_files.build_range_filter(
            self.schema[self.key[0]], [layer_files.covering_range(layers)]
        )
        return in_range & might_match(keys_df, self.key, n_keys)

    def _scan(self, layers: Sequence[Layer]) -> DataFrame:
        return self._open([self.log.folder(layer.folder) for layer in layers])

    def _open(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)


class UpsertTable(LayeredTable):
    """A table that keeps the row with the highest ``precedence`` per key; nulls rank lowest."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str],
        precedence: Sequence[str],
    ) -> None:
        super().__init__(
            spark,
            path,
            schema,
            key,
            lambda rows, keys: deduplicate_by_precedence(rows, keys, precedence),
        )
        self.precedence = precedence

    def history(
        self, since: int | None = None, touched_only: bool = False
    ) -> DataFrame:
        """Return row history from version ``since`` (default: the last ``replace``) in one pass.

        Each visible row appears once, with its ``first_version`` and ``last_version`` in that range.
        Only the layers of those versions are read, so older folders may already have been deleted.
        ``touched_only`` skips the rows for which ``untouched_since`` returns a version.
        """
        history_df = self._lifetimes(since)
        return (history_df.filter("_touched") if touched_only else history_df).drop(
            "_replaced", "_touched"
        )

    def untouched_since(self, since: int | None = None) -> Column:
        """Return a column with each current row's ``first_version`` in ``history``.

        It is null if the row's key may have had other rows; use ``history`` for those keys.
        """
        first_versions = _first_version_by_layer(self._versions_from(since))
        if len(first_versions) < 2:
            return F.lit(max(first_versions.values(), default=0))
        base, *deltas = sorted(first_versions, key=lambda layer: -layer.rows)
        return F.when(~self._touched_by(deltas), first_versions[base])

    def changes(self, since: int) -> DataFrame:
        """Return the change feed of inserts and updates after version ``since``.

        The columns are ``version``, ``old`` and ``new``; ``old`` is null for an insert. Few existing
        rows are shuffled other than those with changed keys. Changes are available back to the
        last ``replace``.
        """
        return (
            self._lifetimes(since)
            .filter(F.col("first_version") > since)
            .select(
                F.col("first_version").alias("version"),
                F.col("_replaced").alias("old"),
                F.struct(*self.schema.names).alias("new"),
            )
        )

    def _lifetimes(self, since: int | None) -> DataFrame:
        snapshots = self._versions_from(since)
        first_versions = _first_version_by_layer(snapshots)
        last_version = F.lit(snapshots[-1].version)
        untouched_columns = {
            "last_version": last_version,
            "_replaced": F.lit(None).cast(self.schema),
            "_touched": F.lit(False),
        }
        if len(first_versions) < 2:
            base_version = F.lit(max(first_versions.values(), default=0))
            return self._scan([*first_versions]).withColumns(
                {"first_version": base_version, **untouched_columns}
            )

        base, *deltas = sorted(first_versions, key=lambda layer: -layer.rows)
        base_version = F.lit(first_versions[base]).alias("first_version")
        untouched_df, touched_df = (
            df.select("*", base_version) for df in self._split(base, deltas)
        )
        candidates_df = touched_df.unionByName(
            self._with_first_version({layer: first_versions[layer] for layer in deltas})
        )

        # The first version may span several layers; only its top-ranked row per key is visible.
        precedence_desc = map(F.desc, self.precedence)
        version_window = Window.partitionBy(*self.key).orderBy(
            "first_version", *precedence_desc
        )
        rank = F.struct(*self.precedence)
        is_visible = F.coalesce(
            rank > F.max(rank).over(before(version_window)), F.lit(True)
        )
        visible_df = (
            candidates_df.withColumn("_wins", is_visible).filter("_wins").drop("_wins")
        )
        touched_columns = {
            "last_version": F.coalesce(
                F.lead("first_version").over(version_window) - 1, last_version
            ),
            "_replaced": F.lag(F.struct(*self.schema.names)).over(version_window),
            "_touched": F.lit(True),
        }
        return untouched_df.withColumns(untouched_columns).unionByName(
            visible_df.withColumns(touched_columns)
        )

    def _versions_from(self, since: int | None) -> list[Snapshot]:
        """Return snapshots from ``since`` (default: the last overwrite) on, as last compacted."""
        snapshots: dict[int, Snapshot] = {}
        for snapshot in map(Snapshot.of, reversed(self.log)):
            snapshots.setdefault(snapshot.version, snapshot)
            if snapshot.afresh or snapshot.version == since:
                break
        if since is not None and since not in snapshots:
            reason = (
                "was started afresh after"
                if snapshots and 0 <= since < min(snapshots)
                else "has no"
            )
            raise LookupError(f"{self.log.path} {reason} version {since}")
        return [*reversed(snapshots.values())] or [Snapshot()]

    def _with_first_version(self, layers: dict[Layer, int]) -> DataFrame:
        versions_df = literal_table(
            self.spark,
            _folder=[layer.folder for layer in layers],
            _version=layers.values(),
        )
        folder = F.substring_index(
            F.substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        joined_df = (
            self._scan(list(layers))
            .withColumn("_folder", folder)
            .join(versions_df, "_folder")
        )
        return joined_df.select(
            *self.schema.names, F.expr("int(_version) AS first_version")
        )


def deduplicate_by_precedence(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``precedence`` for each key.

    Spark also applies a top-1 window limit before the shuffle, so duplicates do not cause skew.
    """
    precedence_window = Window.partitionBy(*key).orderBy(*map(F.desc, precedence))
    ranked_df = rows.withColumn("_rank", F.row_number().over(precedence_window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def select_layers_to_compact(layers: Sequence[Layer]) -> Sequence[Layer]:
    """Return the longest suffix of ``FAN_IN`` or more layers with at most half its rows in the first.

    A large layer is therefore rewritten only once as many rows have been appended after it. Over n
    changes, each row is written about log n times, and a reader opens about log n layers.
    """
    for start in range(len(layers) - FAN_IN + 1):
        if layers[start].rows <= sum(layer.rows for layer in layers[start + 1 :]):
            return layers[start:]
    return ()


def _first_version_by_layer(snapshots: Sequence[Snapshot]) -> dict[Layer, int]:
    """Map each layer of these consecutive snapshots to the first version that contains it."""
    first_snapshot, *later_snapshots = snapshots
    first_versions = dict.fromkeys(first_snapshot.layers, first_snapshot.version)
    return first_versions | {
        snapshot.added: snapshot.version
        for snapshot in later_snapshots
        if snapshot.added
    }
