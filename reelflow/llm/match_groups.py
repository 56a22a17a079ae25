"""From shared keys to groups of rows worth comparing, in tiles of bounded size.

A similarity join first gives every row some keys such that similar rows share
at least one. Rows that share keys, directly or through others, form a group;
each row then travels to its group once, however many keys it shares. Large
groups are cut into tiles, and every pair of tiles is one unit of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelflow.operators.components import connected_components
from reelflow.session import stored


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between consecutive rows of one key, and the partition's first and last row."""
    last = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key, own = (batch.column(i).to_numpy() for i in (0, 1))
        if last is None:
            yield pa.record_batch([pa.array(own[:1]), pa.array([None], pa.int64()), pa.array(key[:1])], ["a", "b", "edge_key"])
        else:
            key, own = np.append(last[0], key), np.append(last[1], own)
        same = np.flatnonzero((key[1:] == key[:-1]) & (own[1:] != own[:-1]))
        yield pa.record_batch([pa.array(own[same]), pa.array(own[same + 1]), pa.nulls(len(same), pa.int64())], ["a", "b", "edge_key"])
        last = key[-1], own[-1]
    if last is not None:
        yield pa.record_batch([pa.array([last[1]]), pa.array([None], pa.int64()), pa.array([last[0]])], ["a", "b", "edge_key"])


def _by_key(keys: DataFrame) -> DataFrame:
    return keys.select("key", "id").repartitionByRange(_partitions(keys), "key", "id").sortWithinPartitions("key", "id")


def _keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose key another id has too, and the partition's first and last row, whose key may go on elsewhere."""
    row = lambda key, own: pa.record_batch([pa.array(key), pa.array(own)], ["key", "id"])
    key, own, linked = np.zeros(0, np.int64), np.zeros(0, np.int64), True
    for batch in batches:
        if batch.num_rows == 0:
            continue
        key, own = (np.append(held, batch.column(i).to_numpy()) for i, held in enumerate((key, own)))
        new = np.append(True, (key[1:] != key[:-1]) | (own[1:] != own[:-1]))
        key, own = key[new], own[new]
        same = key[1:] == key[:-1]
        shared = np.append(linked, same) | np.append(same, False)
        yield row(key[:-1][shared[:-1]], own[:-1][shared[:-1]])
        key, own, linked = key[-1:], own[-1:], shared[-1]
    yield row(key, own)


def shared_keys(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (key, id) without those, but for a few, whose key no other id has."""
    return stored(_by_key(keys).mapInArrow(_keep_shared, "key long, id long"), "shared-keys")


def links_by_shared_key(keys: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all ids of each key of ``keys`` (key, id).

    The rows are range-sorted by key and id and each is linked with the next of
    its key. A key with very many ids thus spreads over tasks like any other
    rows; the few links that cross from one partition to the next are added from
    the partitions' ends.
    """
    links = stored(_by_key(keys).mapInArrow(_link_neighbours, "a long, b long, edge_key long"), "shared-key-links")
    in_order = Window.orderBy("edge_key", "a")
    across = links.filter("edge_key is not null").select(
        F.when(F.lag("edge_key").over(in_order) == F.col("edge_key"), F.lag("a").over(in_order)).alias("b"), "a"
    )
    return links.filter("edge_key is null").select("a", "b").unionByName(across)


def groups_by_shared_key(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (key, id) joined by shared keys: ``id`` and its ``group``; ids that share no key with another are left out."""
    return connected_components(links_by_shared_key(keys)).withColumnRenamed("component", "group")


def tile_pairs(members: DataFrame, capacity: int) -> DataFrame:
    """Units of work that together hold every pair of a group's members that may match.

    ``members`` has ``id``, ``group``, ``band`` (only members of one band or of
    neighbouring bands may match) and ``weight``. A group of up to ``capacity``
    weight is one unit. In a larger one each band is cut into tiles by a hash of
    the id, and each pair of tiles is a unit, so a unit stays bounded and its
    members are repeated only within their own large group.

    Returns ``id``, ``group``, ``unit``, ``tile`` and ``across``: whether the unit is
    for comparing members of different tiles only.
    """
    members = stored(members.select("id", "group", "band", "weight"), "group-members")
    by_band, by_group = Window.partitionBy("group").orderBy("band"), Window.partitionBy("group")
    tiles = F.ceil(F.col("w") / F.lit(capacity)).cast("int")
    beside = lambda shifted, step: F.when(shifted("band").over(by_band) == F.col("band") + step, shifted("tiles").over(by_band)).otherwise(0)
    plan = stored(
        members.groupBy("group", "band").agg(F.sum("weight").alias("w"))
        .withColumn("whole", F.sum("w").over(by_group) <= capacity)
        .withColumn("tiles", F.greatest(tiles, F.lit(1)))
        .select("group", "band", "whole", "tiles", beside(F.lag, -1).alias("below"), beside(F.lead, 1).alias("above")),
        "group-tiles",
    )
    own = F.struct(F.col("band"), F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int").alias("part"))
    in_band = lambda step, n: F.transform(
        F.filter(F.sequence(F.lit(0), F.col(n)), lambda i: i < F.col(n)),
        lambda i: F.struct((F.col("band") + step).alias("band"), i.alias("part")),
    )
    split = (
        members.join(plan.filter("not whole"), ["group", "band"])
        .withColumn("tile", own)
        .withColumn("other", F.explode(F.concat(in_band(-1, "below"), in_band(0, "tiles"), in_band(1, "above"))))
        .select("id", "group", F.xxhash64(F.least("tile", "other"), F.greatest("tile", "other")).alias("unit"),
                F.xxhash64("tile").alias("tile"), (F.col("tile") != F.col("other")).alias("across"))
    )
    one = F.lit(0).cast("long")
    whole = members.join(plan.filter("whole"), ["group", "band"]).select("id", "group", one.alias("unit"), one.alias("tile"), F.lit(False).alias("across"))
    return whole.unionByName(split)


def by_unit(rows: DataFrame) -> DataFrame:
    """``rows`` with each unit's rows side by side in one partition, as ``whole_units`` reads them."""
    return rows.repartition("group", "unit").sortWithinPartitions("group", "unit", "tile")


def whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold only complete units, with the offsets at which the units start and end."""
    held: list[pa.RecordBatch] = []
    previous = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        group, unit = (batch.column(n).to_numpy() for n in ("group", "unit"))
        changes = np.flatnonzero((group[1:] != group[:-1]) | (unit[1:] != unit[:-1])) + 1
        if previous is not None and previous != (group[0], unit[0]):
            changes = np.append(0, changes)
        previous = group[-1], unit[-1]
        if len(changes):
            yield _with_offsets(held + [batch.slice(0, changes[-1])])
            held = []
            batch = batch.slice(changes[-1])
        held.append(batch)
    if held:
        yield _with_offsets(held)


def _with_offsets(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches).combine_chunks()
    group, unit = (table.column(n).to_numpy() for n in ("group", "unit"))
    changes = np.flatnonzero((group[1:] != group[:-1]) | (unit[1:] != unit[:-1])) + 1
    return table, np.concatenate(([0], changes, [len(group)]))


class Clusters:
    """Union-find over the rows of one unit; ``links`` are the joins that connected something."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.links: list[tuple[int, int]] = []

    def join(self, i: int, j: int) -> None:
        a, b = self.root[i], self.root[j]
        if a != b:
            self.root[self.root == max(a, b)] = min(a, b)
            self.links.append((i, j))

    def join_all(self, i: int, others: np.ndarray) -> None:
        while len(others := others[self.root[others] != self.root[i]]):
            self.join(i, others[0])
