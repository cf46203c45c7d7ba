"""Hard negatives by exact inner-product search with coordinate pruning.

Vectors lie in buckets of similar length.  A score an anchor still needs
becomes an angle there, and that angle limits the values that a matching
vector can have in any one coordinate.  Each bucket holds its vectors sorted by
every coordinate, so the feasible values of the anchor's largest coordinates
are ranges of these lists.  Only vectors in all of the ranges are scored.  A
range that covers most of a bucket rules nothing out; then the whole bucket is
scored at once.

The needed score rises with every bucket.  Anchors meet the vectors in cells of
bounded size, so no task holds all of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.encoding import gather
from salesmart.llm.storage import settle

CELL_VECTORS = 1 << 13
CELL_ANCHORS = 1 << 14
BUCKET_VECTORS = 1 << 11
ANCHORS_AT_ONCE = 1 << 10
FOCUS = 3
# Scoring a whole bucket is cheaper than picking from ranges wider than this share of it.
NARROW = 0.1
# Rounding may not cost a match at the very edge of a range.
SLACK = 1e-9

MATCH_SCHEMA = "anchor_id long, slot int, other_id long, score long"


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(vectors), -1)


class Bucket:
    """Vectors of similar length with a sorted list for every coordinate."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.longest = vectors, lengths.max()
        directions = (vectors / np.maximum(lengths, SLACK)[:, None]).T
        self.order = np.argsort(directions, axis=1)
        self.places = np.argsort(self.order, axis=1)
        # The lists follow each other; a step of 4 between them keeps the whole in order.
        steps = 4.0 * np.arange(len(directions))[:, None]
        self.values = (np.take_along_axis(directions, self.order, 1) + steps).ravel()

    def matches(self, anchors: np.ndarray, lengths: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every anchor and vector whose score reaches what the anchor needs, and that score."""
        size, reach = len(self.vectors), lengths * self.longest * (1 + SLACK)
        open_ = np.flatnonzero(needed <= reach)
        if not len(open_):
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        directions = anchors[open_] / np.maximum(lengths[open_], SLACK)[:, None]
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        # A score of 0 or less is within reach of any direction.
        cosine = np.where(needed[open_] > 0, needed[open_] / np.maximum(reach[open_], SLACK), -1)
        angle = np.arccos(np.clip(cosine, -1, 1))[:, None]
        own = np.arccos(np.clip(np.take_along_axis(directions, focus, 1), -1, 1))
        low = np.searchsorted(self.values, np.cos(np.minimum(own + angle, np.pi)) - SLACK + 4.0 * focus) - focus * size
        high = np.searchsorted(self.values, np.cos(np.maximum(own - angle, 0)) + SLACK + 4.0 * focus, "right") - focus * size
        tightest = np.argmin(high - low, axis=1)
        rows = np.arange(len(open_))
        narrow = (high - low)[rows, tightest] < NARROW * size

        few, at = rows[narrow], tightest[narrow]
        first = focus[few, at] * size
        bounds = np.stack([first + low[few, at], first + high[few, at]], axis=1).ravel()
        # Every second run between the bounds is an anchor's range of its tightest list.
        picked, ends = gather(self.order.ravel(), bounds, 2 * np.arange(len(few))) if len(few) else (few, np.zeros(1, int))
        row = np.repeat(few, np.diff(ends))
        for k in range(focus.shape[1]):
            place = self.places[focus[row, k], picked]
            inside = (place >= low[row, k]) & (place < high[row, k])
            row, picked = row[inside], picked[inside]
        scores = np.einsum("ij,ij->i", anchors[open_[row]], self.vectors[picked])
        reached = scores >= needed[open_[row]]

        whole = open_[~narrow]
        all_scores = anchors[whole] @ self.vectors.T
        i, j = np.nonzero(all_scores >= needed[whole][:, None])
        return (np.concatenate([open_[row[reached]], whole[i]]), np.concatenate([picked[reached], j]),
                np.concatenate([scores[reached], all_scores[i, j]]))


def _first(slots: np.ndarray, scores: np.ndarray, ids: np.ndarray, keep: int) -> tuple[np.ndarray, ...]:
    """The first ``keep`` entries of each slot: highest score, then smallest id.  Slots come out in order."""
    order = np.lexsort((ids, -scores, slots))
    slots = slots[order]
    kept = np.append(np.ones(min(keep, len(slots)), bool), slots[keep:] != slots[:-keep])
    return slots[kept], scores[order][kept], ids[order][kept]


def _search_cell(keep: int, same_label: bool):
    """The best ``keep`` vectors of a cell for every slot of its anchors."""

    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        out = [np.zeros((4, 0), np.int64)]
        if anchors.num_rows and vectors.num_rows:
            points, ids, labels = matrix(vectors["vector"]), np.asarray(vectors["vec_id"]), np.asarray(vectors["label"])
            lengths = np.linalg.norm(points, axis=1)
            order = np.argsort(-lengths)
            parts = [order[i:i + BUCKET_VECTORS] for i in range(0, len(order), BUCKET_VECTORS)]
            buckets = [(Bucket(points[p], lengths[p]), ids[p], labels[p]) for p in parts]
            for start in range(0, anchors.num_rows, ANCHORS_AT_ONCE):
                out.append(_search_buckets(anchors.slice(start, ANCHORS_AT_ONCE), buckets, keep, same_label))
        anchor_id, slot, other_id, score = np.concatenate(out, axis=1)
        return pa.table({"anchor_id": anchor_id, "slot": pa.array(slot, pa.int32()), "other_id": other_id, "score": score})

    return search


def _search_buckets(anchors: pa.Table, buckets: list, keep: int, same_label: bool) -> np.ndarray:
    points, own_ids, own_labels = matrix(anchors["vector"]), np.asarray(anchors["vec_id"]), np.asarray(anchors["label"])
    lengths = np.linalg.norm(points, axis=1)
    bands = anchors["bands"].combine_chunks()
    ends = np.asarray(bands.offsets) - bands.offsets[0].as_py()
    low, high = (np.asarray(bands.flatten().field(k)).astype(np.float64) for k in range(2))
    kept = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    needed = low.copy()
    for bucket, ids, labels in buckets:
        row, column, scores = bucket.matches(points, lengths, np.minimum.reduceat(needed, ends[:-1]))
        fits = ((labels[column] == own_labels[row]) == same_label) & (ids[column] != own_ids[row])
        row, column, scores = row[fits], column[fits], scores[fits]
        slots, runs = gather(np.arange(len(low)), ends, row)
        again = np.repeat(np.arange(len(row)), np.diff(runs))
        wanted = (scores[again] >= needed[slots]) & (scores[again] <= high[slots])
        slots, again = slots[wanted], again[wanted]
        kept = _first(*(np.concatenate(pair) for pair in zip(kept, (slots, scores[again], ids[column[again]]))), keep)
        # A full slot needs what its last entry has; an equal score may still win by its id.
        full = np.flatnonzero(kept[0][keep - 1:] == kept[0][:len(kept[0]) - keep + 1]) + keep - 1
        needed[kept[0][full]] = kept[1][full]
    row = np.searchsorted(ends, kept[0], "right") - 1
    return np.stack([own_ids[row], kept[0] - ends[row], kept[2], kept[1].astype(np.int64)])


def _best(anchors: DataFrame, vectors: DataFrame, cells: int, keep: int, same_label: bool) -> DataFrame:
    """The first ``keep`` vectors in each band of each anchor, with their rank from 1."""
    blocks = -(-anchors.count() // CELL_ANCHORS) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("cell", every(cells))
    found = asked.groupBy("cell", "block").cogroup(vectors.withColumn("block", every(blocks)).groupBy("cell", "block")).applyInArrow(
        _search_cell(keep, same_label), MATCH_SCHEMA)
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive, the best-scored rows of other labels that score clearly less.

    Takes ``vec_id``, ``label`` and ``vector``, an array of whole numbers;
    further columns are ignored.  Scores are inner products, exact up to 2^53.
    Rows of higher score come first, then those of smaller ``vec_id``.  An
    anchor's positives are its first ``positives`` other rows of its label;
    negatives have another label and score ``low`` to ``high`` per cent of the
    positive.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, up to ``negatives`` rows for each anchor and positive.
    Rows with a null id, label, vector or component take no part, shorter
    vectors count as filled up with zeros, and of rows that share an id the
    least by label and vector is used.
    """
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    one = whole.groupBy(F.col("vec_id").cast("long")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector"))).alias("row")).select("vec_id", "row.*")
    rows = settle(one.withColumn("anchor", is_anchor), "negatives-rows")
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    filled = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(width or 0) - F.size("vector")))
    rows = rows.withColumn("vector", filled)
    # Of equal vectors with one label only the first few ids can be among the first matches.
    copies = Window.partitionBy("label", "vector").orderBy("vec_id")
    first = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= max(positives + 1, negatives))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ranged = first.select("vec_id", "label", "vector", length.alias("length")).repartitionByRange(
        -(-count // CELL_VECTORS) or 1, F.desc("length"), "vec_id")
    cells = settle(ranged.select("vec_id", "label", "vector", F.spark_partition_id().alias("cell")), "negatives-cells")
    n_cells = (cells.agg(F.max("cell")).first()[0] or 0) + 1

    band = lambda least, most: F.struct(least.cast("double").alias("low"), most.cast("double").alias("high"))
    anchors = rows.where("anchor").select("vec_id", "label", "vector")
    anything = F.array(band(F.lit(float("-inf")), F.lit(float("inf"))))
    chosen = settle(_best(anchors.withColumn("bands", anything), cells, n_cells, positives, True), "negatives-positives")
    ranked = chosen.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "other_id", "score"))).alias("chosen"))
    asking = anchors.join(ranked, "vec_id").select("vec_id", "label", "vector", F.transform(
        "chosen", lambda p: band(F.ceil(low * p.score / 100), F.floor(high * p.score / 100))).alias("bands"))
    found = _best(asking, cells, n_cells, negatives, False)
    positive = chosen.select("anchor_id", (F.col("rank") - 1).alias("slot"), F.col("other_id").alias("positive_id"),
                             F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
