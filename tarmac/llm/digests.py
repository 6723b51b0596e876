"""SHA-256 digests of long sequences, one element at a time."""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_digests(rows: DataFrame, key: str, order: list[str], piece: Column, separator: str) -> DataFrame:
    """``key, digest``: lower-case SHA-256 of each key's pieces in order, joined by ``separator``.

    Sorted rows stream through the hash, so a key's pieces are never held together.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("key", keys), ("digest", pa.string())])
        now, digest = None, None
        for batch in batches:
            out = []
            for k, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is None or k != now:
                    if digest is not None:
                        out.append({"key": now, "digest": digest.hexdigest()})
                    now, digest = k, sha256(body)
                else:
                    digest.update(between + body)
            yield pa.RecordBatch.from_pylist(out, schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"key": now, "digest": digest.hexdigest()}], schema=schema)

    between, kind = separator.encode(), rows.schema[key].dataType
    keys = {"bigint": pa.int64(), "binary": pa.binary(), "string": pa.string()}[kind.simpleString()]
    pieces = rows.select(F.col(key).alias("key"), piece.cast("binary").alias("piece"), *[F.col(c).alias(f"order{i}") for i, c in enumerate(order)])
    ordered = pieces.repartition("key").sortWithinPartitions("key", *[f"order{i}" for i in range(len(order))])
    return ordered.select("key", "piece").mapInArrow(run, f"key {kind.simpleString()}, digest string").withColumnRenamed("key", key)
