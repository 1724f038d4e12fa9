"""Hard negatives for contrastive training, by an inverted multi-index.

For each anchor row, its best matches with the same label are positives. A hard
negative of a positive is a row with another label that scores high, but clearly
below that positive. Scores are inner products of whole-number vectors, so they
are exact.

Each half of a vector has a codebook, and the two nearest centroids name the
cell of a row. Rows are dealt to shards of limited size in the
order of their cells; a cell with many rows spans several shards. A search
in a shard visits cells by a heap over both halves' scores, best first. The score
of a half with a centroid, plus the centroid's radius times the length of the
half, is never below that of any row in the cell. So a search has the true best
rows of a window of scores once no cell left can reach its worst one, and no
result depends on how well the codebooks fit.

A search starts in the shard that holds the anchor. What it finds there rules out
most other shards. A shard is read once and its anchors stream past it, in blocks
where there are very many.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.llm.vectors import codebook
from ridgeline.operators.scratch import Scratch

ROWS_PER_CELL = 256
ROWS_PER_SHARD = 1 << 15
ANCHORS_PER_BLOCK = 1 << 16
# Rows that fit the codebooks, for each centroid.
SAMPLE = 48

INDEX = "vec_id long, label long, anchor boolean, vector binary, first int, second int, first_away double, second_away double"
ASK = "vec_id long, label long, vector binary, low array<long>, high array<long>, shard int"
ANSWER = "anchor_id long, place int, score long, vec_id long"


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of equal length that are stored as bytes."""
    rows = column.to_pylist()
    return np.frombuffer(b"".join(rows), "<f8").reshape(len(rows), -1) if rows else np.zeros((0, 0))


def _whole(column: pa.Array, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, ended with zeros up to ``width``."""
    column = column.cast(pa.list_(pa.float64()))
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width)[None, :] < sizes[:, None]] = np.floor(column.flatten().to_numpy() * scale)
    return out


def _coder(books: list[np.ndarray], width: int, scale: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Gives each row its cell and its distances from the two centroids."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _whole(batch.column("embedding"), width, scale)
            fits = (vectors**2).sum(1) < 2.0**62
            batch, vectors = batch.filter(pa.array(fits)), vectors[fits]
            cells, away = [], []
            for book, half in zip(books, (vectors[:, : width // 2], vectors[:, width // 2 :])):
                nearest = ((book**2).sum(1)[None, :] - 2 * half @ book.T).argmin(1)
                cells.append(nearest.astype(np.int32))
                away.append(np.linalg.norm(half - book[nearest], axis=1))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"),
                    batch.column("label"),
                    batch.column("anchor"),
                    pa.array([v.tobytes() for v in vectors], pa.binary()),
                    *map(pa.array, cells + away),
                ],
                names=["vec_id", "label", "anchor", "vector", "first", "second", "first_away", "second_away"],
            )

    return code


class Shard:
    """Rows of one shard, ordered by cell, and what bounds their scores."""

    def __init__(self, rows: pa.Table, books: list[np.ndarray]):
        cells = np.stack([rows.column(n).to_numpy() for n in ("first", "second")])
        order = np.lexsort(cells[::-1])
        cells = cells[:, order]
        vectors = _matrix(rows.column("vector").combine_chunks())[order]
        # Doubles hold sums of whole numbers exactly up to 2**53.
        self.kind = np.float64 if (vectors**2).sum(1).max() < 2.0**53 else np.int64
        self.vectors = vectors.astype(self.kind)
        self.ids = rows.column("vec_id").to_numpy()[order]
        self.labels = rows.column("label").to_numpy()[order]
        self.half = len(books[0][0])
        self.codes, self.radii, at = [], [], []
        for side, name in enumerate(("first_away", "second_away")):
            codes, which = np.unique(cells[side], return_inverse=True)
            radii = np.zeros(len(codes))
            np.maximum.at(radii, which, rows.column(name).to_numpy()[order])
            self.codes.append(books[side][codes])
            self.radii.append(radii)
            at.append(which)
        starts = np.flatnonzero(np.r_[True, (np.diff(cells, axis=1) != 0).any(0)])
        ends = np.r_[starts[1:], len(order)]
        self.cells = {(at[0][a], at[1][a]): (a, b) for a, b in zip(starts.tolist(), ends.tolist())}

    def search(
        self, anchor: int, label: int, vector: np.ndarray, low: list[int], high: list[int], want: int, same: bool
    ) -> Iterator[tuple[int, int, int]]:
        """The best ``want`` rows in each window of scores, as window, score and id."""
        halves = (vector[: self.half], vector[self.half :])
        bounds = [c @ v + r * np.linalg.norm(v) for c, v, r in zip(self.codes, halves, self.radii)]
        order = [np.argsort(-b, kind="stable").tolist() for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, order))
        slack = 1 + 1e-9 * (abs(first[0]) + abs(second[0]))
        exact = vector.astype(self.kind)
        bars, found = list(low), [[] for _ in low]
        heap = [(-first[0] - second[0], 0, 0)]
        while heap and slack - heap[0][0] >= min(bars):
            _, i, j = heapq.heappop(heap)
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-first[i + 1] - second[0], i + 1, 0))
            if j + 1 < len(second):
                heapq.heappush(heap, (-first[i] - second[j + 1], i, j + 1))
            a, b = self.cells.get((order[0][i], order[1][j]), (0, 0))
            if a == b:
                continue
            scores = self.vectors[a:b] @ exact
            fits = (self.labels[a:b] == label) == same
            fits &= (scores >= min(bars)) & (self.ids[a:b] != anchor)
            at = np.flatnonzero(fits)
            if not len(at):
                continue
            scores, ids = scores[at].astype(np.int64), self.ids[a:b][at]
            for w, top in enumerate(found):
                inside = (scores >= bars[w]) & (scores <= high[w])
                if inside.any():
                    top = sorted(top + list(zip((-scores[inside]).tolist(), ids[inside].tolist())))[:want]
                    found[w] = top
                    if len(top) == want:
                        bars[w] = -top[-1][0]
        for w, top in enumerate(found):
            for score, row in top:
                yield w, -score, row


def _searcher(books: list[np.ndarray], want: int, same: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Searches shards whose rows come first, followed by the anchors that ask."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, key, shard = [], None, None
        for batch in batches:
            keys = np.stack([batch.column(n).to_numpy() for n in ("shard", "block", "asks")])
            cuts = [0, *(np.flatnonzero((np.diff(keys, axis=1) != 0).any(0)) + 1).tolist(), len(batch)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                part, asks = batch.slice(a, b - a), bool(keys[2, a])
                if tuple(keys[:2, a]) != key:
                    rows, key, shard = [], tuple(keys[:2, a]), None
                if not asks:
                    rows.append(part)
                    continue
                if shard is None:
                    shard, rows = Shard(pa.Table.from_batches(rows), books), []
                out = [
                    (anchor, *hit)
                    for anchor, label, vector, low, high in zip(
                        *(part.column(n).to_pylist() for n in ("vec_id", "label")),
                        _matrix(part.column("vector")),
                        *(part.column(n).to_pylist() for n in ("low", "high")),
                    )
                    for hit in shard.search(anchor, label, vector, low, high, want, same)
                ]
                columns = list(zip(*out)) or [[]] * 4
                kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds)], names=["anchor_id", "place", "score", "vec_id"]
                )

    return search


def _router(books: list[np.ndarray], radii: list[np.ndarray], shards: list[tuple[int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sends each anchor to all shards but its own that can hold rows for it."""
    number, least, most = (np.array(c) for c in zip(*shards))
    edges = np.stack([least, most + 1], 1).ravel()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 1024):
                batch = whole.slice(start, 1024)
                vectors = _matrix(batch.column("vector"))
                half = len(books[0][0])
                first, second = (
                    v @ b.T + r[None, :] * np.linalg.norm(v, axis=1)[:, None]
                    for b, r, v in zip(books, radii, (vectors[:, :half], vectors[:, half:]))
                )
                padded = np.c_[first, np.full(len(first), -np.inf)]
                bound = np.maximum.reduceat(padded, edges, axis=1)[:, ::2] + second.max(1)[:, None]
                needs = np.array([min(low) for low in batch.column("low").to_pylist()], float)
                home = batch.column("shard").to_numpy()
                who, where = np.nonzero((bound + 1 + 1e-9 * np.abs(bound) >= needs[:, None]) & (number[None, :] != home[:, None]))
                sent = batch.take(pa.array(who))
                yield sent.set_column(sent.schema.get_field_index("shard"), "shard", pa.array(number[where].astype(np.int32)))

    return route


class Index:
    """All rows by shard, with the codebooks that their cells come from."""

    def __init__(self, scratch: Scratch, rows: DataFrame, scale: int):
        self.scratch = scratch
        facts = rows.agg(F.count("*").alias("n"), F.coalesce(F.max(F.size("embedding")), F.lit(0)).alias("width")).first()
        width = max(2, facts.width)
        size = max(1, math.ceil(math.sqrt(facts.n / ROWS_PER_CELL)))
        picked = rows.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id")).limit(size * SAMPLE).toArrow()
        sample = _whole(picked.column("embedding").combine_chunks(), width, scale) if len(picked) else np.zeros((1, width))
        self.books = [codebook(h, min(size, len(h))) for h in (sample[:, : width // 2], sample[:, width // 2 :])]
        coded = rows.mapInArrow(_coder(self.books, width, scale), INDEX)
        shards = max(1, math.ceil(facts.n / ROWS_PER_SHARD))
        # The hash splits cells with many rows.
        placed = coded.repartitionByRange(shards, "first", "second", F.xxhash64("vec_id"))
        self.rows = scratch.store(placed.withColumn("shard", F.spark_partition_id()))
        self.radii = []
        for book, code, away in zip(self.books, ("first", "second"), ("first_away", "second_away")):
            radii = np.full(len(book), -np.inf)
            for cell, radius in self.rows.groupBy(code).agg(F.max(away)).collect():
                radii[cell] = radius
            self.radii.append(radii)
        self.shards = [tuple(r) for r in self.rows.groupBy("shard").agg(F.min("first"), F.max("first")).orderBy("shard").collect()]

    def _visit(self, asks: DataFrame, want: int, same: bool) -> DataFrame:
        """Answers of the shards that are asked."""
        blocks = asks.groupBy("shard").agg(F.ceil(F.count("*") / ANCHORS_PER_BLOCK).cast("int").alias("blocks"))
        nothing = F.lit(None).cast("array<long>")
        rows = self.rows.join(blocks, "shard").select(
            "shard", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.lit(0).alias("asks"),
            "vec_id", "label", "vector", "first", "second", "first_away", "second_away", nothing.alias("low"), nothing.alias("high"),
        )
        asking = asks.join(blocks, "shard").select(
            "shard", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int").alias("block"), F.lit(1).alias("asks"),
            "vec_id", "label", "vector", F.lit(0).alias("first"), F.lit(0).alias("second"),
            F.lit(0.0).alias("first_away"), F.lit(0.0).alias("second_away"), "low", "high",
        )
        dealt = rows.union(asking).repartition("shard", "block").sortWithinPartitions("shard", "block", "asks")
        return dealt.mapInArrow(_searcher(self.books, want, same), ANSWER)

    def best(self, asks: DataFrame, want: int, same: bool) -> DataFrame:
        """For each anchor and window of scores the best ``want`` rows, with their
        ``rank``: those with the anchor's label if ``same``, else those with another."""
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "vec_id")

        def top(answers: DataFrame) -> DataFrame:
            return answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= want)

        near = self.scratch.store(top(self._visit(asks, want, same)))
        bars = near.where(F.col("rank") == want).groupBy(F.col("anchor_id").alias("vec_id")).agg(
            F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("bars")
        )
        raised = F.transform("low", lambda low, place: F.greatest(low, F.try_element_at("bars", place)))
        further = asks.join(bars, "vec_id", "left").withColumn("low", raised).drop("bars").select(*asks.columns)
        if len(self.shards) > 1:
            sent = self.scratch.store(further.mapInArrow(_router(self.books, self.radii, self.shards), asks.schema))
            near = near.drop("rank").union(self._visit(sent, want, same))
            return self.scratch.store(top(near))
        return near


def mine(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, lowest: int = 50, highest: int = 95, scale: int = 256
) -> DataFrame:
    """The best hard negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label`` (a whole number); other
    columns are not used. ``is_anchor`` tells which rows are anchors. Each component
    is multiplied by ``scale`` and rounded down. An anchor's positives are the
    ``positives`` other rows with its label that score highest. A negative has
    another label and scores between ``lowest`` and ``highest`` percent of the
    positive. Higher scores come first, ties by ``vec_id``.

    Rows with a null id or label, and those whose vector is null, has null or
    non-finite components or is too long for scores in 64 bits, take no part. A
    shorter vector counts as ended with zeros. Rows with one ``vec_id`` count once:
    the one with the smallest label and vector. Anchors without positives, and
    positives without negatives, have no rows in the result.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (
        vectors.where("vec_id is not null and label is not null and embedding is not null").where(finite)
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding", is_anchor.alias("anchor"))
        .groupBy("vec_id").agg(F.min(F.struct("label", "embedding", "anchor")).alias("row")).select("vec_id", "row.*")
    )
    index = Index(scratch, scratch.store(rows), scale)
    limit = 2**63 - 1
    anchors = index.rows.where("anchor").select(
        "vec_id", "label", "vector", F.array(F.lit(-limit)).alias("low"), F.array(F.lit(limit)).alias("high"), "shard"
    )
    matches = index.best(anchors, positives, True)
    windows = (
        matches.where("score >= 0")
        .withColumn("low", F.expr(f"cast(ceil(cast(score as decimal(20, 0)) * {lowest} / 100) as long)"))
        .withColumn("high", F.expr(f"cast(floor(cast(score as decimal(20, 0)) * {highest} / 100) as long)"))
        .groupBy(F.col("anchor_id").alias("vec_id"))
        .agg(F.array_sort(F.collect_list(F.struct("rank", "low", "high"))).alias("windows"))
    )
    asks = scratch.store(
        anchors.select("vec_id", "label", "vector", "shard").join(windows, "vec_id")
        .select("vec_id", "label", "vector", "windows.low", "windows.high", "shard")
    )
    found = index.best(asks, negatives, False)
    chosen = matches.select("anchor_id", (F.col("rank") - 1).alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("vec_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )
