"""Near-duplicate vectors by an inverted multi-index.

Each half of a vector has its own codebook. The two codebooks span a grid of
cells, and every vector lies in the cell of its two nearest centroids. A
search visits cells in the order of their summed distances (a multi-sequence
traversal) until it has seen as many as the wanted recall takes. That number
is measured on vectors at exactly the similarity limit, the hardest case.
All vectors found are verified by their cosine in double precision.

Only vectors with equal labels are compared. Large cells are split into
blocks that are compared block by block. A block returns the number of links
of each vector and enough links to keep connected vectors connected, so the
output stays in proportion to the input.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.operators.graph import components
from ridgeline.operators.scratch import Scratch


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(1)[None, :]


def codebook(points: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """Centroids by Lloyd's algorithm, from evenly spaced starting points."""
    centroids = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(1)
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(centroids)
        np.add.at(total, nearest, points)
        centroids[count > 0] = total[count > 0] / count[count > 0, None]
    return centroids


class MultiIndex:
    """Two codebooks and the number of cells that a search visits."""

    def __init__(self, sample: np.ndarray, size: int, similarity: float, recall: float):
        self.half = sample.shape[1] // 2
        size = min(size, len(sample))
        self.books = [codebook(part, size) for part in (sample[:, : self.half], sample[:, self.half :])]
        self.size = size
        away = np.random.default_rng(7).normal(size=sample.shape)
        away -= (away * sample).sum(1, keepdims=True) * sample
        norms = np.linalg.norm(away, axis=1, keepdims=True)
        near = similarity * sample + math.sqrt(1 - similarity**2) * away / np.where(norms == 0, 1, norms)
        at = self.nearest(near, 1)[:, 0]
        most = size * size
        visits = 16
        while True:
            visits = min(visits, most)
            place = self.nearest(sample, visits) == at[:, None]
            if visits == most or place.any(1).mean() >= recall:
                break
            visits *= 2
        seen = np.sort(np.where(place.any(1), place.argmax(1), visits - 1))
        self.visits = int(seen[min(len(seen) - 1, math.ceil(recall * len(seen)))]) + 1

    def nearest(self, vectors: np.ndarray, many: int) -> np.ndarray:
        """The ``many`` nearest cells of each vector, nearest first."""
        a = _distances(vectors[:, : self.half], self.books[0])
        b = _distances(vectors[:, self.half :], self.books[1])
        order_a, order_b = a.argsort(1), b.argsort(1)
        a, b = np.take_along_axis(a, order_a, 1), np.take_along_axis(b, order_b, 1)
        # The i-th and j-th nearest halves have (i + 1) * (j + 1) - 1 cells before them.
        i, j = np.divmod(np.arange(self.size**2), self.size)
        i, j = i[(i + 1) * (j + 1) <= many], j[(i + 1) * (j + 1) <= many]
        best = (a[:, i] + b[:, j]).argsort(1, kind="stable")[:, :many]
        return np.take_along_axis(order_a, i[best], 1) * self.size + np.take_along_axis(order_b, j[best], 1)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _indexed(shared):
    """For each vector a row in its own cell, and one in each visited cell."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                if not batch.num_rows:
                    continue
                width = batch.column("width").to_numpy()
                for w in np.unique(width):
                    part = batch.filter(pa.array(width == w))
                    if w not in shared.value:
                        continue
                    cells = shared.value[w].nearest(_matrix(part.column("unit")), shared.value[w].visits)
                    yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(cells))], [*part.schema.names, "cells"])

    return index


def _linked(similarity: float):
    """Compare the vectors of one block of a cell with a block of searches."""

    def compare(group: pa.Table) -> pa.Table:
        own = np.array(group.column("own").to_pylist(), bool)
        rows = group.column("row").to_numpy()
        unit = np.array(group.column("unit").to_pylist(), np.float64)
        homes, cells = group.column("home").to_numpy(), group.column("cells").to_pylist()
        held, search = np.flatnonzero(own), np.flatnonzero(~own)
        h, s = np.nonzero(unit[held] @ unit[search].T >= similarity) if len(held) and len(search) else (held[:0], held[:0])
        h, s = held[h], search[s]
        visited = {i: set(cells[i]) for i in set(h.tolist())}
        # Where each finds the other, the pair counts once.
        once = np.array([rows[b] < rows[a] or homes[b] not in visited[a] for a, b in zip(h.tolist(), s.tolist())], bool)
        keep = (rows[h] != rows[s]) & once if len(h) else once
        h, s = h[keep], s[keep]
        label = rows.copy()
        while len(h):
            low = np.minimum(label[h], label[s])
            new = label.copy()
            np.minimum.at(new, h, low)
            np.minimum.at(new, s, low)
            if (new == label).all():
                break
            label = new
        n = np.bincount(np.concatenate([h, s]), minlength=len(rows))
        at = np.flatnonzero(n)
        return pa.table({"row": rows[at], "n": n[at].astype(np.int64), "hub": label[at]})

    return compare


def near_duplicates(
    vectors: DataFrame, similarity: float = 0.98, recall: float = 0.99, most_samples: int = 20_000,
    cell_rows: int = 50, block_rows: int = 512,
) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``
    (``vec_id, embedding, label``; other columns are ignored).

    ``n_links`` counts the other vectors found with equal label and a cosine of
    at least ``similarity``; ``component_id`` is the smallest vec_id reachable
    by links; ``kept`` marks the row with that id. A row links with nothing if
    its label is null or its vector is null, empty, zero, or has null or
    non-finite components. Vectors of different lengths are not compared. Rows
    that are equal in all three columns count as one vector.

    The codebooks are fitted on at most about ``most_samples`` vectors of each
    length, chosen by a hash. All vectors are indexed and searched.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    row = F.xxhash64("vec_id", "label", "embedding", F.col("vec_id").isNull())
    exact = F.transform("embedding", lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("exact", F.lit(0.0), lambda a, x: a + x * x))
    usable = scratch.store(
        vectors.where("label is not null and size(embedding) > 0")
        .where(~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
        .select(row.alias("row"), "label", exact.alias("exact")).withColumn("norm", norm).where("norm > 0")
        .select("row", "label", F.size("exact").alias("width"), F.transform("exact", lambda x: x / F.col("norm")).alias("unit"))
        .dropDuplicates(["row"])
    )
    indexes = {}
    for width, n, labels in usable.groupBy("width").agg(F.count(F.lit(1)), F.countDistinct("label")).collect():
        picked = usable.where((F.col("width") == width) & (F.pmod(F.xxhash64("row"), F.lit(1 << 20)) < (1 << 20) * min(1.0, most_samples / n)))
        sample = np.array([r.unit for r in picked.orderBy("row").select("unit").collect()], np.float64)
        if len(sample):
            indexes[width] = MultiIndex(sample, min(256, max(1, math.ceil(math.sqrt(n / labels / cell_rows)))), similarity, recall)
    shared = spark.sparkContext.broadcast(indexes)
    indexed = scratch.store(
        usable.mapInArrow(_indexed(shared), "row long, label int, width int, unit array<double>, cells array<long>")
        .withColumn("home", F.col("cells")[0])
    )
    key = ["label", "width", "cell"]
    held = indexed.withColumn("cell", F.col("home"))
    searches = indexed.withColumn("cell", F.explode("cells"))
    blocks = (
        searches.groupBy(key).agg(
            F.ceil(F.count(F.lit(1)) / (8 * block_rows)).alias("of_searches"),
            F.ceil(F.count(F.when(F.col("cell") == F.col("home"), 1)) / block_rows).alias("of_held"),
        )
    ).where("of_held > 0")

    def dealt(rows: DataFrame, own: bool) -> DataFrame:
        """Each row in its own block, once for each block on the other side."""
        mine, other = ("of_held", "of_searches") if own else ("of_searches", "of_held")
        block, against = F.pmod(F.xxhash64("row"), mine), F.explode(F.sequence(F.lit(0), F.col(other) - 1))
        placed = rows.join(blocks, key).withColumn("against", against)
        pair = (block, F.col("against")) if own else (F.col("against"), block)
        return placed.select(*key, pair[0].alias("held_block"), pair[1].alias("search_block"), "row", "unit", "home", "cells", F.lit(own).alias("own"))

    links = scratch.store(
        dealt(held, True).unionByName(dealt(searches, False))
        .groupBy(*key, "held_block", "search_block")
        .applyInArrow(_linked(similarity), "row long, n long, hub long")
    )
    counts = links.groupBy("row").agg(F.sum("n").alias("n_links"))
    found = components(links.select("row", "hub")).withColumnRenamed("node", "row")
    full = vectors.select("vec_id", row.alias("row")).join(counts, "row", "left").join(found, "row", "left")
    full = full.withColumn("component", F.coalesce("component", "row"))
    smallest = full.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return full.join(smallest, "component").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias("kept"),
    )
