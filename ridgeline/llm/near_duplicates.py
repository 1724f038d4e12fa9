"""Near-duplicate texts: an exact similarity join on word shingles.

Two texts link when the Jaccard similarity of their sets of distinct
shingles (runs of consecutive words, A-Z folded) reaches a threshold. The
join follows the prefix-filtering family of algorithms:

* Shingles are ordered rare first. In that order two linked texts share a
  shingle within a short prefix of both, so only prefixes are joined.
* Length, positional and suffix filters drop pairs that cannot reach the
  threshold. The suffix filter splits the hash range into 512 parts and keeps
  one bit for each: whether the set has an odd number of shingles there. Every
  part whose bits differ holds at least one shingle that only one of the two
  texts has. Then the prefix shingles that a pair shares are counted: with the
  shingles behind them they must be enough for the threshold.
* The pairs that remain are verified on their whole texts, once each.

Large groups of copies never produce all their pairs. Equal sets count as
one. Each text is first verified against one partner only, the text with the
fewest rare shingles among those that share a prefix shingle, which in a
group of near copies is the one closest to all others. Whatever that links
is one component, and only pairs between different components are looked at
after that. No link that would join two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.prefilter import Marks
from ridgeline.llm.words import WORD_BASE, Rolling, blocks, mix, scan
from ridgeline.operators.graph import components
from ridgeline.operators.scratch import Scratch

PARITY_WORDS = 8


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts' distinct shingle hashes, row by row and sorted within a row,
    and where each row starts. A text with fewer words than ``width`` has its
    whole word sequence as its one shingle; a text without words has none."""
    words = scan(texts, fold=True)
    count = np.diff(words.first)
    rolling = Rolling(words.hashes, WORD_BASE)
    at = np.flatnonzero(words.left() >= width)
    short = np.flatnonzero((count > 0) & (count < width))
    first = np.concatenate([at, words.first[short]])
    end = np.concatenate([at + width, words.first[short + 1]])
    rows = np.concatenate([words.rows(at), short])
    grams = rolling.runs(first, end)
    order = np.argsort(grams)
    order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
    grams, rows = grams[order], rows[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (rows[1:] != rows[:-1])
    grams, rows = grams[new], rows[new]
    return grams, np.searchsorted(rows, np.arange(len(texts) + 1))


def _summed(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's values, modulo 2**64."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=total[1:])
    return total[first[1:]] - total[first[:-1]]


def _signatures(grams: np.ndarray, first: np.ndarray) -> np.ndarray:
    return mix(_summed(mix(grams ^ np.uint64(0x5851F42D4C957F2D)), first))


def _profiles(width: int):
    """Per text: size of its set, a hash of the set, and its parity bits."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            grams, first = shingle_sets(batch.column("text"), width)
            n = batch.num_rows
            rows = np.repeat(np.arange(n), np.diff(first))
            part = rows * (64 * PARITY_WORDS) + (grams >> np.uint64(55)).astype(np.int64)
            odd = (np.bincount(part, minlength=n * 64 * PARITY_WORDS) & 1).astype(np.uint8)
            bits = np.packbits(odd.reshape(n, -1), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("twin"), pa.array(np.diff(first)),
                    pa.array(_signatures(grams, first).view(np.int64)),
                    *(pa.array(bits[:, k].copy()) for k in range(PARITY_WORDS)),
                ],
                ["doc_id", "twin", "size", "node", *(f"p{k}" for k in range(PARITY_WORDS))],
            )

    return profile


def _frequent(width: int, most: int = 1 << 22):
    """Shingles that repeat among up to ``most`` successive ones, with counts."""

    def counted(parts: list[np.ndarray]) -> pa.RecordBatch:
        grams, counts = np.unique(np.concatenate(parts), return_counts=True)
        keep = counts > 1
        return pa.RecordBatch.from_arrays([pa.array(grams[keep].view(np.int64)), pa.array(counts[keep])], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [np.zeros(0, np.uint64)], 0
        for batch in blocks(batches):
            parts.append(shingle_sets(batch.column("text"), width)[0])
            held += len(parts[-1])
            if held >= most:
                yield counted(parts)
                parts, held = [np.zeros(0, np.uint64)], 0
        yield counted(parts)

    return count


def _prefixes(width: int, threshold: float, frequent: tuple[np.ndarray, np.ndarray]):
    """The prefix of each text's set: its rarest shingles, with their places."""
    known, level = frequent

    def prefix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            grams, first = shingle_sets(batch.column("text"), width)
            size = np.diff(first)
            rows = np.repeat(np.arange(len(size)), size)
            nodes = _signatures(grams, first)
            if len(known):
                at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
                order = np.argsort(np.where(known[at] == grams, level[at], 0).astype(np.uint16), kind="stable")
                order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
                grams = grams[order]
            place = np.arange(len(grams)) - first[rows]
            kept = place <= (size - np.ceil(size * threshold - 1e-9).astype(np.int64))[rows]
            rows = rows[kept]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(grams[kept].view(np.int64)), pa.array(place[kept].astype(np.int32)),
                    pa.array(size[rows].astype(np.int32)), pa.array(nodes[rows].view(np.int64)),
                ],
                ["gram", "place", "size", "node"],
            )

    return prefix


def _sharing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by shingle, place, size and node: each further text of
    a shingle beside the first one. Holds one row between batches."""
    names = ["gram", "place", "size", "node"]
    lead = last = None
    for batch in batches:
        rows = np.stack([batch.column(c).cast(pa.int64()).to_numpy() for c in names])
        if not rows.shape[1]:
            continue
        if last is not None:
            rows = np.concatenate([lead, last, rows], axis=1)
        new = np.ones(rows.shape[1], bool)
        new[1:] = rows[0, 1:] != rows[0, :-1]
        leader = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        fresh = rows[3] != rows[3, leader]
        fresh[1:] &= (rows[3, 1:] != rows[3, :-1]) | new[1:]
        if last is not None:
            fresh[:2] = False
        lead, last = rows[:, leader[-1:]], rows[:, -1:]
        at = np.flatnonzero(fresh)
        yield pa.RecordBatch.from_arrays(
            [*(pa.array(rows[k, at]) for k in range(4)), *(pa.array(rows[k, leader[at]]) for k in (1, 2, 3))],
            [*names, "lead_place", "lead_size", "lead"],
        )


def _verified(width: int, threshold: float):
    """The pairs of texts whose similarity reaches the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(blocks(batches, "text_a"), "text_b"):
            a, first_a = shingle_sets(batch.column("text_a"), width)
            b, first_b = shingle_sets(batch.column("text_b"), width)
            n = batch.num_rows
            size_a, size_b = np.diff(first_a), np.diff(first_b)
            rows = np.concatenate([np.repeat(np.arange(n), size_a), np.repeat(np.arange(n), size_b)])
            grams = np.concatenate([a, b])
            order = np.argsort(grams)
            order = order[np.argsort(rows[order].astype(np.uint16), kind="stable")]
            grams, rows = grams[order], rows[order]
            both = rows[1:][(grams[1:] == grams[:-1]) & (rows[1:] == rows[:-1])]
            common = np.bincount(both, minlength=n)
            linked = common >= threshold * (size_a + size_b - common) - 1e-9
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(linked))

    return verify


def _can_link(threshold: float, a: str, b: str) -> Column:
    """Length and positional filters on the rows of two texts for a shingle
    that both have, ``a`` and ``b`` being the prefixes of their columns. What
    else they share lies before it in both texts or behind it in both."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    place_a, place_b = F.col(f"{a}place"), F.col(f"{b}place")
    most = F.least(place_a, place_b) + F.least(size_a - place_a, size_b - place_b)
    long_enough = F.least(size_a, size_b) >= threshold * F.greatest(size_a, size_b) - 1e-9
    return long_enough & (most >= _needed(threshold, size_a, size_b))


def _sharing_enough(rows: DataFrame, threshold: float, pair: tuple[str, str], a: str, b: str) -> DataFrame:
    """From one row for each prefix shingle of a ``pair``: the pairs that can
    reach the threshold, and how many such shingles they share. A shingle that
    comes later in both texts lies behind the prefix of one of them."""
    size_a, size_b = F.col(f"{a}size"), F.col(f"{b}size")
    behind = F.least(size_a - F.col(f"{a}place"), size_b - F.col(f"{b}place")) - 1
    beyond = F.ceil(F.greatest(size_a, size_b) * threshold - 1e-9) - 1
    return (
        rows.groupBy(*pair)
        .agg(
            F.count(F.lit(1)).alias("shared"), F.min(F.least(behind, beyond)).alias("later"),
            F.first(_needed(threshold, size_a, size_b)).alias("needed"),
        )
        .where(F.col("shared") + F.col("later") >= F.col("needed"))
    )


def _needed(threshold: float, size_a: Column, size_b: Column) -> Column:
    """How many shingles two linked texts have in common at least."""
    return (size_a + size_b) * (threshold / (1 + threshold)) - 1e-6


def near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, most_frequent: int = 1 << 18
) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest doc_id that can be reached by links, the
    row's own included. ``docs`` needs ``doc_id`` (long) and ``text``; other
    columns are ignored. A null or empty text has no shingles and no links.
    Rows may repeat and share ids: each row is linked by its own text. A null
    doc_id is kept; its component is null if no member has an id.

    ``most_frequent`` bounds the list of frequent shingles that every task
    gets (12 bytes each). It changes the order of shingles and so the speed,
    never the result.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark)
    texts = docs.select("doc_id", F.hash("text").alias("twin"), "text")
    parity = [f"p{k}" for k in range(PARITY_WORDS)]
    profiles = scratch.store(
        texts.mapInArrow(
            _profiles(width),
            "doc_id long, twin int, size long, node long, " + ", ".join(f"{p} long" for p in parity),
        )
    )
    # One text stands for all with the same set.
    nodes = scratch.store(
        profiles.where("size > 0").groupBy("node").agg(
            F.min(F.struct("doc_id", "twin")).alias("text_key"), *(F.first(p).alias(p) for p in parity)
        )
    )
    total = profiles.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    frequent = (
        texts.select("text").mapInArrow(_frequent(width), "gram long, n long")
        .groupBy("gram").agg(F.sum("n").alias("n"))
        .where(F.col("n") > max(2, total // most_frequent))
        .toPandas()
    )
    known = frequent["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    level = np.minimum(16 * np.log2(np.maximum(frequent["n"].to_numpy(np.float64), 1)), 60000).astype(np.uint16)
    sharing = scratch.store(
        texts.select("text")
        .mapInArrow(_prefixes(width, threshold, (known[order], level[order])), "gram long, place int, size int, node long")
        .repartition("gram")
        .sortWithinPartitions("gram", "place", "size", "node")
        .mapInArrow(
            _sharing, "gram long, place long, size long, node long, lead_place long, lead_size long, lead long"
        )
    )

    def verify(pairs: DataFrame) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(nodes.select(F.col("node").alias(side), F.col("text_key").alias(f"key_{side}")), side)
        pairs = scratch.store(pairs)
        keys = pairs.select(F.explode(F.array("key_a", "key_b")).alias("key")).select("key.*")
        wanted = Marks(keys, "doc_id", "twin").split(texts, "doc_id", "twin")
        for side in "ab":
            source = wanted.select(
                F.struct("doc_id", "twin").alias(f"key_{side}"), F.col("text").alias(f"text_{side}")
            )
            pairs = pairs.join(source, f"key_{side}")
        return pairs.select("a", "b", "text_a", "text_b").mapInArrow(_verified(width, threshold), "a long, b long")

    # A pair that fails here because its shingles have several first texts is
    # looked at again below.
    closest = scratch.store(
        _sharing_enough(sharing.where(_can_link(threshold, "", "lead_")), threshold, ("node", "lead"), "", "lead_")
        .groupBy("node").agg(F.max(F.struct("shared", "lead")).alias("best"))
        .select(F.col("node").alias("a"), F.col("best.lead").alias("b"))
    )
    links = scratch.store(verify(closest))
    near = scratch.store(components(links))

    def labelled(rows: DataFrame, node: str, label: str) -> DataFrame:
        known = near.select(F.col("node").alias(node), F.col("component").alias(label))
        return rows.join(known, node, "left").withColumn(label, F.coalesce(label, node))

    # Prefix rows of texts that are not yet in one component with the first
    # text of the shingle, against all rows of that shingle.
    placed = scratch.store(labelled(labelled(sharing, "node", "at"), "lead", "lead_at"))
    apart = placed.where("at != lead_at")
    row = ["gram", "place", "size", "node", "at"]
    leaders = apart.select("gram", *(F.col(f"lead_{c}").alias(c) for c in ("place", "size")), F.col("lead").alias("node"), F.col("lead_at").alias("at")).distinct()
    everyone = (
        placed.select(*row, (F.col("at") != F.col("lead_at")).alias("apart"))
        .join(apart.select("gram").distinct(), "gram", "left_semi")
        .unionByName(leaders.withColumn("apart", F.lit(False)))
    )

    def with_parity(rows: DataFrame, side: str) -> DataFrame:
        full = rows.join(nodes.select("node", *parity), "node")
        return full.select("gram", *(F.col(c).alias(f"{side}_{c}") for c in full.columns if c != "gram"))

    differing = sum(F.bit_count(F.col(f"a_{p}").bitwiseXOR(F.col(f"b_{p}"))) for p in parity)
    sizes = F.col("a_size"), F.col("b_size")
    shared = (
        with_parity(apart.select(row), "a").join(with_parity(everyone, "b"), "gram")
        .where(F.col("a_at") != F.col("b_at"))
        .where(~F.col("b_apart") | (F.col("a_node") < F.col("b_node")))  # each pair once per shingle
        .where(_can_link(threshold, "a_", "b_"))
        .where(differing <= sizes[0] + sizes[1] - 2 * _needed(threshold, *sizes))
        .withColumns({"a": F.least("a_node", "b_node"), "b": F.greatest("a_node", "b_node")})
    )
    pairs = (
        _sharing_enough(shared, threshold, ("a", "b"), "a_", "b_").select("a", "b")
        .join(closest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")), ["a", "b"], "left_anti")
    )
    pairs = scratch.store(pairs)
    links = links.unionByName(verify(pairs))
    groups = components(links)
    labels = scratch.store(
        profiles.select("doc_id", "size", "node").join(groups, "node", "left")
        .select("doc_id", "size", F.when(F.col("size") > 0, F.coalesce("component", "node")).alias("component"))
    )
    smallest = labels.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labels.join(smallest, "component", "left").select(
        "doc_id", F.col("size").alias("n_shingles"), F.coalesce("smallest", "doc_id").alias("component_id")
    )
