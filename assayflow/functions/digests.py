"""Digests of long sequences of rows, in constant memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def digest_groups(rows: DataFrame, group: str, order: list[Column | str], text: str, algorithm: str, separator: str, distinct: bool = False) -> DataFrame:
    """(group, digest) for each value of `group`: the hex digest of its texts in `order`, joined by `separator`.

    Rows reach their task sorted and feed the digest one after another, so a group may be larger than memory. Null texts count
    as empty, and a null group is a group like others. With `distinct`, rows of a group that are equal in `order` count once.
    """
    by = [c for c in order if isinstance(c, str) and c not in (group, text)]
    dealt = rows.select(group, F.col(text).cast("binary").alias(text), *by).repartition(group)
    if distinct:
        dealt = dealt.dropDuplicates([group, *by])  # no second shuffle: the rows of a group lie together
    sorted_rows = dealt.sortWithinPartitions(group, *order)
    schema = StructType([rows.schema[group], StructField("digest", StringType())])
    between = separator.encode()

    def feed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            keys, texts, done = batch.column(0), pc.fill_null(batch.column(1), b""), []
            runs = pc.run_end_encode(keys)
            offsets = pa.concat_arrays([pa.array([0], pa.int32()), runs.run_ends])
            joined = pc.binary_join(pa.ListArray.from_arrays(offsets, texts), pa.scalar(between, texts.type))
            for key, data in zip(runs.values.to_pylist(), joined, strict=True):
                if state is not None and key == current:
                    state.update(between)
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.new(algorithm)
                state.update(data.as_buffer())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], keys.type), pa.array([d for _, d in done], pa.string())], [group, "digest"])
            kind = keys.type
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()], pa.string())], [group, "digest"])

    return sorted_rows.mapInArrow(feed, schema)
