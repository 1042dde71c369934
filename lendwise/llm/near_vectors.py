"""Near-duplicate embeddings by an exact metric range join.

Unit vectors with cosine at least c lie within r = sqrt(2 - 2c) of each other.
Pivots cut the space into cells, each vector at home in the cell of its nearest
pivot.  If x is at home with pivot p, and y within r of x, then by the triangle
inequality y is at most 2r further from p than from its own pivot q; in
Euclidean space also |y-p|^2 - |y-q|^2 <= 2r |p-q|.  A vector is copied to the
cells that meet both bounds, so each cell finds all partners of its home
vectors by itself.

Vectors that are null, zero, or hold null or non-finite components link with
nothing, nor do vectors of different lengths or without a vec_id.  Equal vectors are
compared once.  Rows that share a vec_id count as separate vectors, each with links of
its own.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.llm.components import components
from lendwise.llm.work import written

#: Distinct vectors per pivot, and the most pivots, which travel to every task.
PER_PIVOT = 8192
MOST_PIVOTS = 1024

#: Home vectors and members of a cell that meet in one task; larger cells are split.
HOME_BLOCK = 16_384
MEMBER_BLOCK = 65_536

#: Room for the rounding of single-precision products, and of distances.
ROUNDING = 2e-5

_PLACED = "rep long, copies long, vector array<double>, cell int, home boolean"
_LINKS = "rep long, links long, low long"


def _unit(column: pa.ListArray) -> np.ndarray:
    """A list column of equally long vectors as rows of length 1."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _placement(pivots: np.ndarray, first_cell: int, radius: float):
    """Task code that copies vectors to the cells where partners may be at home."""
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            squares = np.maximum(0, 2 - 2 * _unit(batch["vector"]) @ pivots.T)
            far, home = np.sqrt(squares), squares.argmin(axis=1)
            rows = np.arange(len(home))
            near = far[rows, home][:, None]
            meets = ((far - near <= 2 * radius + ROUNDING)
                     & (squares - near ** 2 <= 2 * radius * between[home] + ROUNDING))
            meets[rows, home] = True
            row, cell = np.nonzero(meets)
            copied = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [copied["rep"], copied["copies"], copied["vector"],
                 pa.array((cell + first_cell).astype(np.int32)), pa.array(cell == home[row])],
                ["rep", "copies", "vector", "cell", "home"])
    return place


def _root(parent: np.ndarray, node: np.ndarray) -> np.ndarray:
    while (up := parent[node]).tobytes() != node.tobytes():
        node = up
    return node


def _join(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the sets of each a[i] and b[i] together in the forest ``parent``."""
    while a.size:
        a, b = _root(parent, a), _root(parent, b)
        apart = a != b
        a, b = np.maximum(a, b)[apart], np.minimum(a, b)[apart]
        np.minimum.at(parent, a, b)


def _compare(threshold: float):
    """Task code that links the home vectors of one block with a block of members."""
    def links(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        vectors = _unit(table["vector"].chunk(0))
        asks = np.flatnonzero(table["asks"].to_numpy())
        answers = np.flatnonzero(~table["asks"].to_numpy())
        reps, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        # Rows are numbered by rep, so that the smallest row of a set names it.
        ids, number = np.unique(reps, return_inverse=True)
        parent = np.arange(ids.size)
        count = np.zeros(ids.size, np.int64)
        single = vectors.astype(np.float32)
        members = single[answers].T
        step = max(1, 16_000_000 // max(1, answers.size))
        for begin in range(0, asks.size, step):
            block = asks[begin:begin + step]
            cosine = single[block] @ members
            row, column = np.nonzero(cosine >= threshold - ROUNDING)
            close = np.flatnonzero(cosine[row, column] < threshold + ROUNDING)
            row, column = block[row], answers[column]
            keep = np.ones(row.size, bool)
            for part in np.array_split(close, close.size // 100_000 + 1):
                keep[part] = np.einsum("ij,ij->i", vectors[row[part]], vectors[column[part]]) >= threshold
            row, column = row[keep], column[keep]
            np.add.at(count, number[row], copies[column])
            _join(parent, number[row], number[column])
        asked = np.unique(number[asks])
        joined = np.union1d(asked, np.flatnonzero(parent != np.arange(ids.size)))
        return pa.table({"rep": ids[joined], "links": count[joined],
                         "low": ids[_root(parent, joined)]})
    return links


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    n_links counts the other vectors with a cosine of at least ``threshold``;
    component_id is the smallest vec_id reachable over such links.
    """
    radius = float(np.sqrt(2 - 2 * threshold))
    value = F.col("embedding").cast("array<double>")
    usable = (F.size(value) > 0) & F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x)
                                            & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"),
                          F.when(F.coalesce(usable, F.lit(False)) & F.col("vec_id").isNotNull(), value)
                          .alias("vector"))
    rows = rows.withColumn("key", F.when(F.col("vector").isNotNull(), F.struct(
        F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b"))))
    # A distinct vector goes by a number of its own, rep, because several may share a vec_id.
    distinct = written(rows.where("vector IS NOT NULL").groupBy("key")
                       .agg(F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"),
                            F.first("vector").alias("vector"))
                       .withColumn("rep", F.monotonically_increasing_id()), "distinct-vectors")
    placed, first_cell = None, 0
    for width, count in sorted(distinct.groupBy(F.size("vector")).count().collect()):
        same = distinct.where(F.size("vector") == width)
        picked = (same.orderBy("key")
                  .limit(min(MOST_PIVOTS, -(-count // PER_PIVOT))).select("vector").collect())
        pivots = _unit(pa.array([r[0] for r in picked], pa.list_(pa.float64())))
        part = same.select("rep", "copies", "vector").mapInArrow(
            _placement(pivots, first_cell, radius), _PLACED)
        placed = part if placed is None else placed.union(part)
        first_cell += len(picked)
    if placed is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    placed = written(placed, "vector-cells")
    cells = placed.groupBy("cell").agg(
        F.ceil(F.count_if("home") / HOME_BLOCK).alias("homes"),
        F.ceil(F.count(F.lit(1)) / MEMBER_BLOCK).alias("members"))
    placed = placed.join(cells.where("homes > 0"), "cell")
    own = F.xxhash64("rep")
    asks = placed.where("home").select(
        "cell", (F.pmod(own, "homes") + 1).alias("i"),
        F.explode(F.sequence(F.lit(1), "members")).alias("j"),
        "rep", "copies", "vector", F.lit(True).alias("asks"))
    answers = placed.select(
        "cell", F.explode(F.sequence(F.lit(1), "homes")).alias("i"),
        (F.pmod(own, "members") + 1).alias("j"), "rep", "copies", "vector", F.lit(False).alias("asks"))
    found = written(asks.union(answers).groupBy("cell", "i", "j")
                    .applyInArrow(_compare(threshold), _LINKS), "vector-links")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    sets = components(found.select(F.col("rep").alias("u"), F.col("low").alias("v")))
    linked = (distinct.select("key", "rep", "smallest").join(links, "rep")
              .join(sets, F.col("rep") == F.col("node"), "left"))
    named = (linked.where("component IS NOT NULL").groupBy(F.col("component").alias("set"))
             .agg(F.min("smallest").alias("first")))
    groups = (linked.join(named, F.col("component") == F.col("set"), "left")
              .select("key", "links", F.coalesce("first", "smallest").alias("component")))
    return (rows.select("vec_id", "key").join(groups, "key", "left")
            .select("vec_id", F.coalesce(F.col("links") - 1, F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
