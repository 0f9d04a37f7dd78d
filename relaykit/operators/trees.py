"""Tree climbing by pointer jumping.

Span trees have no depth limit, and a recursive query would need one round per level. Instead every
node keeps a pointer to an ancestor and, each round, jumps to its ancestor's pointer, so a chain of
length d is resolved in about log3(d) rounds of two equi-joins each. Each round's state is
written as a table to the shared checkpoint folder, which cuts the lineage and bounds what a lost
executor costs.

Rounds shuffle every node again. Most keys (the sources of a fleet) have few nodes, so where a job has measured which
keys are large, the nodes of all others are shuffled once and followed inside the tasks that receive them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaykit.llm.grouped import whole_groups
from relaykit.operators.ordered import cut_keys
from relaykit.session import folder_exists, materialise, remove_own_folder, work_dir

#: More rounds than this means a pointer cycle (2^64 levels cannot occur).
MAX_ROUNDS = 64


class _State:
    """The nodes of a climb as tables in the shared folder. Each round adds a table of its own,
    partitioned by ``__done``, so a finished node is written once; only the latest table's
    unfinished part is still climbing."""

    def __init__(self, nodes: DataFrame) -> None:
        self.spark = nodes.sparkSession
        self.schema = nodes.drop("__done").schema
        self.finished: list[str] = []
        self.add(nodes)

    def _read(self, folders: list[str], done: bool) -> DataFrame:
        rows = (self.spark.read.schema(self.schema).parquet(*folders) if folders
                else self.spark.createDataFrame([], self.schema))
        return rows.withColumn("__done", F.lit(done))

    def add(self, nodes: DataFrame) -> None:
        """Writes the nodes that moved in a round. Whether any still climbs is read from the folder
        listing, so it needs no extra job."""
        path = work_dir(self.spark, "climb")
        nodes.write.mode("overwrite").option("compression", "zstd").partitionBy("__done").parquet(path)
        self.pending = f"{path}/__done=false" if folder_exists(self.spark, f"{path}/__done=false") else None
        if folder_exists(self.spark, f"{path}/__done=true"):
            self.finished.append(f"{path}/__done=true")

    def climbing(self) -> DataFrame:
        return self._read([self.pending], False)

    def done(self) -> DataFrame:
        return self._read(self.finished, True)


def _jump(pending: DataFrame, look: DataFrame, key: list[str], value: str | None,
          carry: str | None) -> DataFrame:
    """Moves every pending node to its pointer's pointer (or finishes it at its pointer's top)."""
    p, lk = pending.alias("p"), look.alias("l")
    joined = p.join(lk, [F.col(f"p.{k}") == F.col(f"l.{k}") for k in key]
                    + [F.col("p.__ptr") == F.col("l.__pid")], "left")
    missing = F.col("l.__pid").isNull()
    ends = missing | F.col("l.__pdone")
    step = [*[F.col(f"p.{k}").alias(k) for k in key], F.col("p.__id").alias("__id"),
            F.when(ends, F.lit(None)).otherwise(F.col("l.__pptr")).alias("__ptr"),
            ends.alias("__done"),
            F.col("l.__ptop").alias("__top"),
            (F.col("p.__dist") + F.coalesce(F.col("l.__pdist"), F.lit(0))).alias("__dist")]
    if value is not None:
        step.append(F.col("l.__ptval").alias("__tval"))
    if carry is not None:
        step.append(F.when(missing, F.col("p.__path"))
                    .otherwise(F.concat(F.col("l.__ppath"), F.col("p.__path"))).alias("__path"))
    return joined.select(*step)


def _numbers(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """The columns with their values numbered alike, nulls as -1."""
    codes = pa.chunked_array([c for column in columns for c in column.chunks], columns[0].type).combine_chunks().dictionary_encode()
    return np.split(codes.indices.fill_null(-1).to_numpy(), np.cumsum([len(c) for c in columns])[:-1])


def follow(nodes: pa.Table, key: list[str]) -> pa.Table:
    """The nodes of a climb, finished where they are pending. Those that lead into a cycle are left as they are."""
    count = nodes.num_rows
    owner, known = np.zeros(count, dtype=np.int64), np.ones(count, dtype=bool)
    for k in key:
        codes, = _numbers(nodes[k])
        known &= codes >= 0
        _, owner = np.unique(owner * (count + 1) + codes, return_inverse=True)
    ids, pointers = _numbers(nodes["__id"], nodes["__ptr"])
    own = np.where(known & (ids >= 0), owner * (2 * count + 1) + ids, -1)
    wanted = owner * (2 * count + 1) + pointers
    order = np.argsort(own, kind="stable")
    place = np.minimum(np.searchsorted(own[order], wanted), count - 1)
    found = known & (pointers >= 0) & (own[order[place]] == wanted)

    # A link to a node that is not there leads to one past the last.
    done = np.append(nodes["__done"].to_numpy(), True)
    up = np.append(np.where(found, order[place], count), count)
    up = np.where(done, np.arange(count + 1), up)
    dist = np.append(nodes["__dist"].to_numpy(), 0)
    for _ in range(MAX_ROUNDS):
        if done[up].all():
            break
        dist, up = dist + np.where(done[up], 0, dist[up]), np.where(done[up], up, up[up])
    ended = done[up][:count]
    top = pa.array(up[:count], mask=~ended | (up[:count] == count))
    new = {"__ptr": nodes["__ptr"].take(pa.array(np.arange(count), mask=ended)),
           "__done": pa.array(ended), "__top": nodes["__top"].take(top),
           "__dist": pa.array(np.where(ended, dist[:count], nodes["__dist"].to_numpy()))}
    if "__tval" in nodes.column_names:
        new["__tval"] = nodes["__tval"].take(top)
    return pa.table([new.get(c, nodes[c]) for c in nodes.column_names], names=nodes.column_names)


def _follow_whole(nodes: DataFrame, key: list[str]) -> DataFrame:
    """The finished nodes of keys that fit one task."""
    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "__key", rows=100_000):
            yield from follow(table.drop_columns("__key"), key).to_batches()

    whole = nodes.withColumn("__key", F.xxhash64(*key)).repartition(*key).sortWithinPartitions("__key")
    return whole.mapInArrow(finish, nodes.schema)


class PointerCycleError(RuntimeError):
    """A chain of parent pointers does not end: the input links form a cycle."""


def climb(nodes: DataFrame, key: list[str], node: str, parent: str, stop: str,
          value: str | None = None, carry: str | None = None, weight: str | None = None,
          max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Follows ``parent`` links from every node up to its nearest stop node.

    ``stop`` marks nodes where the climb ends (a node without parent always ends it). Returns
    ``key``, ``node`` and: ``top`` (the stop node reached, the node itself if it is one), ``dist``
    (links followed, or the sum of the ``weight`` of the nodes left behind when given),
    ``top_value`` (the top's ``value`` column, when given) and ``path`` (the ``carry`` values
    from the top down to the node, when given). A link to a node that is not in the table ends
    the climb with a null top.

    Where ``ordered.bucket_width`` was told which keys are large, only the nodes of those take rounds.
    Each round is two equi-joins whose result is written as a table to the shared folder (one
    job per round, a lineage of one round, nothing to recompute after a lost executor). The
    unfinished part of a round is removed once the next one is written.
    """
    is_stop = F.col(stop) | F.col(parent).isNull()
    step_len = F.col(weight).cast("long") if weight is not None else F.lit(1).cast("long")
    cols = [*[F.col(k) for k in key], F.col(node).alias("__id"),
            F.when(~is_stop, F.col(parent)).alias("__ptr"),
            is_stop.alias("__done"),
            F.when(is_stop, F.col(node)).alias("__top"),
            F.when(is_stop, F.lit(0).cast("long")).otherwise(step_len).alias("__dist")]
    if value is not None:
        cols.append(F.when(is_stop, F.col(value)).alias("__tval"))
    if carry is not None:
        cols.append(F.array(F.col(carry)).alias("__path"))
    nodes = nodes.select(*cols)
    large, small = cut_keys(key) if carry is None else None, None
    if large is not None:
        small = _State(_follow_whole(nodes.where(~large), key))
        if small.pending:
            raise PointerCycleError("parent links form a cycle")
        nodes = nodes.where(large)
    state = _State(nodes)

    rounds = 0
    while state.pending:
        rounds += 1
        if rounds > max_rounds:
            raise PointerCycleError(f"parent links did not converge in {max_rounds} rounds")
        pending, left = state.climbing(), state.pending
        look = state.done().unionByName(pending).select(
            *key, F.col("__id").alias("__pid"), F.col("__ptr").alias("__pptr"),
            F.col("__done").alias("__pdone"), F.col("__top").alias("__ptop"),
            F.col("__dist").alias("__pdist"),
            *([F.col("__tval").alias("__ptval")] if value is not None else []),
            *([F.col("__path").alias("__ppath")] if carry is not None else []))
        # Two jumps against the same table per round: a pointer of length d becomes 3d.
        first = _jump(pending, look, key, value, carry)
        second = _jump(first.where(~F.col("__done")), look, key, value, carry)
        state.add(first.where(F.col("__done")).unionByName(second))
        remove_own_folder(state.spark, left)

    out = [*key, F.col("__id").alias(node), F.col("__top").alias("top"), F.col("__dist").alias("dist")]
    if value is not None:
        out.append(F.col("__tval").alias("top_value"))
    if carry is not None:
        out.append(F.col("__path").alias("path"))
    done = state.done() if small is None else state.done().unionByName(small.done())
    return done.select(*out)


def reach(starts: DataFrame, links: DataFrame, key: list[str], node: str, following: str) -> DataFrame:
    """All nodes (``key``, ``node``) that can be reached from the ``starts`` by ``links``, which lead from each ``node`` to
    one ``following`` at most. The nodes of a round jump twice as far as those of the round before, so a chain of
    any length needs few rounds."""
    jump = materialise(links.where(F.col(following).isNotNull()).select(
        *key, F.col(node).alias("__from"), F.col(following).alias("__to")), "links")
    known = materialise(starts.select(*key, node).distinct(), "reached")
    while True:
        ahead = known.join(jump.withColumnRenamed("__from", node), [*key, node]).select(*key, F.col("__to").alias(node))
        new = materialise(ahead.distinct().join(known, [*key, node], "left_anti"), "reached")
        if new.isEmpty():
            return known
        known = known.union(new)
        jump = materialise(jump.withColumnRenamed("__to", "__via").join(
            jump.withColumnRenamed("__from", "__via"), [*key, "__via"]).select(*key, "__from", "__to"), "links")
