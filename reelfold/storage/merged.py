"""A persisted table that merges updates exactly once, without rereading their sources."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelfold.errors import MissingInput
from reelfold.storage import files
from reelfold.storage.journal import Journal
from reelfold.storage.layouts import Layout, PlainLayout

# Number of superseded versions retained on disk for in-flight readers.
KEPT_STATES = 8

# In a layered table, this many layers with equal merge counts are compacted into one.
FAN_IN = 4


class MergedTable:
    """A Parquet table under `root`, reduced to one row per key by `combine`.

    `combine` must preserve the schema and be independent of input order and batching.

    By default, each merge rewrites the table. A `layered` table uses merge-on-read instead, storing
    updates alongside existing rows, which suits tables far larger than their updates. Over
    n merges, both the layer count and the number of rewrites per row are O(log n).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        combine: Callable[[DataFrame], DataFrame],
        layered: bool = False,
        layout: Layout = PlainLayout(),
    ):
        self._journal = Journal(spark, root)
        self._combine = combine
        self._layered = layered
        self._layout = layout
        self._own_layers: set[str] = set()
        self._replaced: list[list[str]] = []

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge."""
        entry = self._journal.latest()
        if "layers" not in entry:
            raise MissingInput(f"nothing has been merged into {self._journal.root}")
        df = self._scan(entry, entry["layers"])
        return self._combine(df) if len(entry["layers"]) > 1 else df

    def merge(self, updates: DataFrame, source: str | None, sequence: int = 0) -> bool:
        """Merge `updates`, unless this `sequence` or a later one was already applied for `source`.

        The rows and the applied sequence number are committed atomically. `source` may be None
        for idempotent updates. Returns whether the merge was applied.
        """
        entry = self._journal.latest()
        applied_sequences = entry.get("applied", {})
        layers = entry.get("layers", [])
        if sequence <= applied_sequences.get(source, -1):
            return False
        num_merges = entry["version"] + 1
        num_retained = _layer_count(num_merges) - 1 if self._layered else 0
        replaced_layers = layers[num_retained:]
        if replaced_layers:
            updates = self._scan(entry, replaced_layers).unionByName(updates)
        merged = self._combine(updates)
        layer_id = self._journal.new_id()
        self._layout.write(merged, self._journal.folder(layer_id))
        self._journal.append(
            entry,
            layers=[*layers[:num_retained], layer_id],
            applied=(
                applied_sequences
                if source is None
                else {**applied_sequences, source: sequence}
            ),
            schema=merged.schema.jsonValue(),
        )
        self._own_layers.add(layer_id)
        self._retire(replaced_layers)
        return True

    def _retire(self, replaced_layers: list[str]) -> None:
        """Expire superseded layers so that a long-running stream doesn't fill the disk.

        Only layers written by this instance are deleted.
        """
        self._replaced.append(
            [layer_id for layer_id in replaced_layers if layer_id in self._own_layers]
        )
        self._own_layers.difference_update(replaced_layers)
        if len(self._replaced) > KEPT_STATES:
            for layer_id in self._replaced.pop(0):
                fs, hadoop_path = files.resolve_hadoop_path(
                    self._journal.spark, self._journal.folder(layer_id)
                )
                fs.delete(hadoop_path, True)

    def _scan(self, entry: dict, layers: list[str]) -> DataFrame:
        schema = StructType.fromJson(entry["schema"])
        paths = map(self._journal.folder, layers)
        return self._layout.read(self._journal.spark, schema, list(paths))


def _layer_count(num_merges: int) -> int:
    """Return the number of layers after `num_merges` merges.

    Compaction works like carrying in a base-`FAN_IN` counter, so this is the digit sum in that base.
    """
    return num_merges % FAN_IN + _layer_count(num_merges // FAN_IN) if num_merges else 0
