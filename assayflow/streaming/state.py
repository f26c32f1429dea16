"""Per-batch state for streaming jobs that write several tables.

`foreachBatch` may replay a batch after a failure, so every output of batch N is written under `batch_id=N`
(overwriting a partial earlier attempt), and a commit marker for N is written last. A batch reads only the state of
committed batches before it, so a replayed batch sees exactly what its first attempt saw.

Stores are kept as changes: a batch writes only the rows it adds or replaces, and a store's state is its initial
snapshot plus the changes of committed batches (for keyed stores, the latest batch's row of a key wins). A trigger
therefore writes in proportion to its own input, not to the size of the store. Every `compact_every` batches the state
of each store is written once as a new snapshot (`_compacted/<store>/upto=N`), and later batches read that snapshot
plus only the changes after it, so the number of change folders a batch reads stays bounded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from assayflow.operators.changes import apply_changes
from assayflow.sources.tables import list_children, path_exists, write_snapshot


class BatchState:
    """Tables written per micro-batch under one root folder."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 20):
        self.spark = spark
        self.root = root
        self.compact_every = compact_every

    def _path(self, name: str, batch_id: int | None = None) -> str:
        base = os.path.join(self.root, name)
        return base if batch_id is None else os.path.join(base, f"batch_id={batch_id}")

    def committed(self) -> list[int]:
        """Batch ids whose outputs are complete, ascending."""
        path = self._path("_commits")
        ids = [int(d.split("=", 1)[1]) for d in list_children(self.spark, path) if d.startswith("batch_id=")]
        return sorted(i for i in ids if path_exists(self.spark, os.path.join(path, f"batch_id={i}", "_SUCCESS")))

    def commit(self, batch_id: int) -> None:
        write_snapshot(self.spark.range(1).select(F.lit(batch_id).alias("batch")), self._path("_commits", batch_id))

    def write(self, name: str, batch_id: int, df: DataFrame) -> None:
        write_snapshot(df, self._path(name, batch_id))

    def before(self, batch_id: int) -> list[int]:
        return [b for b in self.committed() if b < batch_id]

    def latest(self, name: str, batch_id: int, initial: DataFrame) -> DataFrame:
        """The snapshot written by the last committed batch before `batch_id`, or `initial`."""
        earlier = [b for b in self.before(batch_id) if path_exists(self.spark, self._path(name, b))]
        if not earlier:
            return initial
        return self.spark.read.schema(initial.schema).parquet(self._path(name, earlier[-1]))

    def appended(self, name: str, schema, upto: int | None = None) -> DataFrame:
        """All rows appended under `name` by committed batches (before `upto` when given)."""
        ids = self.committed() if upto is None else self.before(upto)
        paths = [self._path(name, b) for b in ids if path_exists(self.spark, self._path(name, b))]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_changes(self, name: str, batch_id: int, df: DataFrame, schema: T.StructType) -> None:
        """Write the rows batch `batch_id` adds to (or replaces in) store `name`, in the store's `schema` and tagged
        with the batch id."""
        typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        write_snapshot(typed.withColumn("__batch", F.lit(batch_id).cast("long")), self._path(name, batch_id))

    def changes(self, name: str, batch_id: int, schema: T.StructType) -> DataFrame:
        """The rows written by `write_changes` for one batch."""
        return self.spark.read.schema(schema).parquet(self._path(name, batch_id))

    def _compaction(self, name: str, ids: list[int]) -> int | None:
        """The newest batch among `ids` whose compacted snapshot of store `name` is complete."""
        for b in reversed(ids):
            path = os.path.join(self.root, "_compacted", name, f"upto={b}")
            if path_exists(self.spark, os.path.join(path, "_SUCCESS")):
                return b
        return None

    def current(
        self, name: str, batch_id: int | None, initial: DataFrame, key: list[str] | None = None, compacted_below: int | None = None
    ) -> DataFrame:
        """Store `name` as left by committed batches before `batch_id` (by all committed batches when None).

        Without a key the changes are added rows. With a key, the row of a changed key comes from the latest batch
        that wrote it, and replaces every row of that key in the base snapshot. The base is the newest compacted
        snapshot of a committed batch in range (below `compacted_below` when given), else `initial`; only changes
        after it are read.
        """
        ids = self.committed() if batch_id is None else self.before(batch_id)
        upto = self._compaction(name, ids if compacted_below is None else [b for b in ids if b < compacted_below])
        base = initial
        if upto is not None:
            compacted = os.path.join(self.root, "_compacted", name, f"upto={upto}")
            base = self.spark.read.schema(initial.schema).parquet(compacted)
            ids = [b for b in ids if b > upto]
        paths = [self._path(name, b) for b in ids if path_exists(self.spark, self._path(name, b))]
        if not paths:
            return base
        schema = T.StructType(initial.schema.fields + [T.StructField("__batch", T.LongType())])
        deltas = self.spark.read.schema(schema).parquet(*paths)
        cols = initial.columns
        if key is None:
            return base.unionByName(deltas.drop("__batch"))
        values = [c for c in cols if c not in key]
        latest = deltas.groupBy(*key).agg(F.max_by(F.struct(*values), F.col("__batch")).alias("__row"))
        latest = latest.select(*key, *[F.col(f"__row.{c}").alias(c) for c in values]).select(*cols)
        return apply_changes(base, latest, key)

    def maybe_compact(self, batch_id: int, initial: dict[str, DataFrame], keys: dict[str, list[str] | None]) -> None:
        """After batch `batch_id` commits, write each store's state as a compacted snapshot every `compact_every`
        batches. Runs after the commit marker, so a failure here leaves an incomplete folder that readers ignore; a
        replayed batch rewrites the same content, built from an older snapshot so it never reads the folder it
        overwrites."""
        if self.compact_every <= 0 or (batch_id + 1) % self.compact_every:
            return
        for name, key in keys.items():
            state = self.current(name, batch_id + 1, initial[name], key, compacted_below=batch_id)
            write_snapshot(state, os.path.join(self.root, "_compacted", name, f"upto={batch_id}"))
