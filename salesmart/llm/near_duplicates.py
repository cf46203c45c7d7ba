"""Near duplicates by a chosen-path set similarity join.

A document is a set of word shingles with a fixed row of minwise tokens for
each of several independent trees.  They send it down: at each node two of the
tree's tokens are chosen at random, the same ones for every document there, and their values
name the child nodes.  Similar documents share most tokens and so keep
meeting.  Nodes that are small enough are compared exhaustively on full sets.

Documents with equal sets are one member of the join, so copies cost nothing.
Near copies of one text would fill node after node down to the last level.
So large nodes whose members are much alike are first compared in blocks.  If that links at
least half of a node into one group, only the strays outside the group are
left to compare with the whole node, once for all nodes that the group fills.

Other large nodes branch on.  Those that are still large after some levels go
on without branching: documents that merely share a passage part there, while
their number of rows no longer grows.  What stays large down to the last level
is compared in blocks, and its strays with the whole node.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.components import connected_components
from salesmart.llm.storage import settle
from salesmart.llm.words import mix, pair, slices, word_hashes

# Levels as (levels, branches).  Averaged over the tokens too, all trees miss a pair of similarity 0.85 with
# probability 6e-8 if its node gets small while branching and 6e-6 if it goes on to the last level; at 0.8
# that is 2e-6 and 2e-4.  Trees that shared their tokens would miss together, and so far more often.
TREES = 5
FIRST_LEVELS = (2, 2)
NEXT_LEVELS = [(1, 2), (1, 2), (4, 1)]
# Blocks in which a member of large nodes is first compared; the strays' comparison covers the rest.
DEALS = 2
# Tokens of each tree.
TOKENS = 24
# Larger blocks copy fewer rows where a node has to be compared in several.
NODE_MEMBERS = 512
# Agreement in marks from which a large node is taken for near copies: those reach 0.7 to 0.9, shared passages 0.6.
ALIKE = 0.67

# Similar sets agree in most marks, one bit of each token.  A pair that lacks this many of the marks it should share
# is not compared on full sets; a similar pair looks so different with a chance of 1e-7.
MISSING_MARKS = 22

SET_SCHEMA = "doc_id long, n_shingles long, set_a long, set_b long, tokens binary, marks binary"
MARK_BYTES = -(-TREES * TOKENS // 64) * 8
NODE_SCHEMA = "node long, doc_id long"
MEMBER_SCHEMA = "block long, asks boolean, doc_id long, marks binary, shingles binary"
LINK_SCHEMA = "doc_id long, other_id long"
# Text hashed at once, which takes some forty times its size in memory.
HASHED_BYTES = 1 << 20
# The lowest bits of a node hold its tree.
TREE_BITS = np.uint64(7)
FACTORS = mix(np.arange(1, TREES * TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text: ``size`` words with A-Z lower-cased.

    A text with fewer words has one shingle, the whole of it; one without words has none.
    """
    words, offsets = word_hashes(texts, lower=True)
    shingles = words
    for k in range(1, size):
        shingles = pair(shingles[:max(len(words) - k, 0)], words[k:])
    sets = []
    for start, end in zip(offsets[:-1], offsets[1:]):
        if end - start >= size:
            sets.append(np.unique(shingles[start:end - size + 1]))
        else:
            whole = words[start:min(start + 1, end)]
            for k in range(start + 1, end):
                whole = pair(whole, words[k:k + 1])
            sets.append(whole)
    return sets


def _sign(size: int):
    """Per document: its set's size and fingerprint, its minwise tokens, and the last bit of each as a mark."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=HASHED_BYTES):
            sets = shingle_sets(batch.column("text"), size)
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            heads = np.cumsum(sizes[full]) - sizes[full]
            values = np.concatenate([np.zeros(0, np.uint64), *sets])
            prints = np.zeros((2, len(sets)), np.uint64)
            tokens = np.zeros((len(sets), TREES * TOKENS), "<u4")
            if len(full):
                for k in range(2):
                    prints[k, full] = np.add.reduceat(mix(values + np.uint64(k + 1)), heads)
                for k, factor in enumerate(FACTORS):
                    tokens[full, k] = np.minimum.reduceat(values * factor, heads) >> np.uint64(32)
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": sizes,
                "set_a": prints[0].view(np.int64), "set_b": prints[1].view(np.int64),
                "tokens": pa.array([t.tobytes() for t in tokens], pa.binary()),
                "marks": pa.array([m.tobytes().ljust(MARK_BYTES, b"\0") for m in np.packbits(tokens & 1, axis=1)], pa.binary())})

    return sign


def _branch(levels: int, branches: int):
    """Send each ``(nodes, doc_id, tokens)`` row down ``levels`` levels from all its nodes, to ``branches`` children at each."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "tokens"):
            tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "<u4").reshape(
                -1, TREES * TOKENS)
            nodes = batch.column("nodes")
            node = np.asarray(nodes.flatten()).view(np.uint64)
            row = np.repeat(np.arange(len(nodes)), np.diff(np.asarray(nodes.offsets)))
            for _ in range(levels):
                children, tree = [], node & TREE_BITS
                for k in range(branches):
                    # The second choice steps on from the first, so the two differ.
                    step = mix(node) // np.uint64(TOKENS) % np.uint64(TOKENS - 1) + np.uint64(1)
                    choice = (mix(node) + np.uint64(k) * step) % np.uint64(TOKENS)
                    value = tokens[row, (tree * np.uint64(TOKENS) + choice).astype(np.int64)].astype(np.uint64)
                    child = pair(node, value * np.uint64(TOKENS) + choice)
                    children.append(child & ~TREE_BITS | tree)
                node, row = np.concatenate(children), np.tile(row, branches)
            yield pa.record_batch({"node": node.view(np.int64),
                                   "doc_id": batch.column("doc_id").take(pa.array(row))})

    return branch


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut rows sorted by ``block`` into one table per block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block = np.asarray(batch.column("block"))
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(block)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column("block")[0].as_py() != block[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _compare(percent: int):
    """Group the members of each block that similar sets connect, and link every member to the least of its group."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _groups(batches):
            docs, asks = np.asarray(block["doc_id"]), np.asarray(block["asks"])
            sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block["shingles"]]
            marks = np.frombuffer(b"".join(block["marks"].to_pylist()), np.uint64).reshape(len(sets), -1)
            asking = np.flatnonzero(asks)
            differing = sum(np.bitwise_count(m[asking, None] ^ m).astype(np.int16) for m in marks.T)
            near = differing <= TREES * TOKENS * (1 - percent / 100) / 2 + MISSING_MARKS
            near[np.arange(len(asking)), asking] = False
            sizes = np.array([len(s) for s in sets])
            if not near.any():
                continue
            # Small numbers in place of hashes let a table of flags tell what two sets share.
            distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
            sets = np.split(numbers, np.cumsum(sizes)[:-1])
            held = np.zeros(len(distinct), bool)
            group = np.arange(len(sets))
            for row in np.flatnonzero(near.any(axis=1)):
                i = asking[row]
                wanted = np.flatnonzero(near[row] & (group != group[i]) & (
                    100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])))
                if not len(wanted):
                    continue
                held[sets[i]] = True
                hit = held[np.concatenate([sets[j] for j in wanted])]
                held[sets[i]] = False
                shared = np.add.reduceat(hit, np.cumsum(sizes[wanted]) - sizes[wanted], dtype=np.int64)
                for j in wanted[100 * shared >= percent * (sizes[wanted] + sizes[i] - shared)]:
                    if group[j] != group[i]:
                        group[group == group[j]] = group[i]
            # Stars take fewer rounds to join up across blocks than chains.
            least = docs.copy()
            np.minimum.at(least, group, docs)
            linked = least[group] != docs
            yield pa.record_batch({"doc_id": docs[linked], "other_id": least[group][linked]})

    return compare


def _links(texts: DataFrame, marks: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """Fetch the full set of every ``(block, asks, doc_id)`` and compare within blocks."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=HASHED_BYTES):
            places = batch.column("places").to_pylist()
            row = np.repeat(np.arange(len(places)), [len(p) for p in places])
            sets = pa.array([s.tobytes() for s in shingle_sets(batch.column("text"), size)], pa.binary())
            table = pa.record_batch({
                "block": pa.array([p["block"] for ps in places for p in ps], pa.int64()),
                "asks": pa.array([p["asks"] for ps in places for p in ps], pa.bool_()),
                "doc_id": batch.column("doc_id").take(pa.array(row))})
            for start in range(0, len(row), 1024):
                part = table.slice(start, 1024)
                for name, column in (("marks", batch.column("marks")), ("shingles", sets)):
                    part = part.append_column(name, column.take(pa.array(row[start:start + 1024])))
                yield part

    places = members.groupBy("doc_id").agg(F.collect_list(F.struct("block", "asks")).alias("places"))
    sets = texts.join(places.join(marks, "doc_id"), "doc_id").mapInArrow(spread, MEMBER_SCHEMA)
    blocks = sets.repartition("block").sortWithinPartitions("block")
    return settle(blocks.mapInArrow(_compare(percent), LINK_SCHEMA), "near-links")


def _with_company(members: DataFrame) -> DataFrame:
    """Members of nodes that hold several, with their number; of small nodes with the same members, only one."""
    # Two sums with seeds of their own tell sets of members apart; one alone is too short for many sets.
    who = [F.sum(F.xxhash64(F.lit(seed), "doc_id") % (1 << 40)).alias(f"who_{seed}") for seed in range(2)]
    nodes = members.groupBy("node").agg(F.count("*").alias("members"), *who).where("members > 1")
    # Large nodes all stay, since each parts its members in its own way.
    one = F.when(F.col("members") > NODE_MEMBERS, F.col("node"))
    chosen = nodes.groupBy("members", "who_0", "who_1", one).agg(F.min("node").alias("node")).select("node", "members")
    # Stored, so that each level joins its rows once.
    return settle(members.join(chosen, "node").select("node", "doc_id", "members"), "near-nodes")


def _alike(large: DataFrame, marks: DataFrame) -> DataFrame:
    """Nodes whose members agree in most marks, as near copies of one text do and texts that share a passage don't.

    This only decides where members are compared, so 16 marks are enough.
    """
    bits = F.conv(F.hex(F.substring("marks", 3, 2)), 16, 10).cast("int")
    agreement = [F.abs(2 * F.avg(F.shiftright("bits", k).bitwiseAND(1)) - 1) for k in range(16)]
    return large.join(marks, "doc_id").select("node", bits.alias("bits")).groupBy("node").agg(
        (sum(agreement) / 16).alias("agreement")).where(F.col("agreement") >= ALIKE).select("node")


def _deal(large: DataFrame) -> DataFrame:
    """Blocks of the members of large nodes; each node deals them out anew, so the blocks of several nodes link up."""
    largest = large.groupBy("doc_id").agg(F.collect_list(F.struct("members", "node")).alias("nodes")).select(
        "doc_id", F.inline(F.slice(F.sort_array("nodes", asc=False), 1, DEALS)))
    part = F.pmod(F.xxhash64("node", "doc_id"), F.ceil(F.col("members") / NODE_MEMBERS))
    return largest.select(F.xxhash64("node", part).alias("block"), F.lit(True).alias("asks"), "doc_id")


def _grouped(large: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members of large nodes with their linked group, and the main group of each node.

    A main group that has at least half of its node has ``filled`` it.
    """
    found = connected_components(links)
    placed = settle(large.join(found, large.doc_id == found.id, "left").select(
        "node", "doc_id", "members", F.coalesce("component", "doc_id").alias("component")), "near-groups")
    main = placed.groupBy("node", "component").agg(F.count("*").alias("n"), F.first("members").alias("members")).groupBy(
        "node").agg(F.max(F.struct("n", "component", "members")).alias("main"))
    return placed, settle(main.select(
        "node", F.col("main.component").alias("main"), (2 * F.col("main.n") >= F.col("main.members")).alias("filled")), "near-main")


def _meetings(placed: DataFrame, main: DataFrame) -> DataFrame:
    """Where the strays outside their node's main group meet the others.

    That is the main group if it has filled the node, so that a group is listed and compared once however many
    nodes it fills, and else the node.
    """
    place = F.when(F.col("filled"), F.col("main")).otherwise(F.col("node")).alias("place")
    strays = placed.join(main, "node").where("component != main").select(place, "doc_id", F.lit(True).alias("stray"))
    filling = main.where("filled").select(F.col("main").alias("component"))
    groups = placed.join(filling, "component", "left_semi").select("component", "doc_id", F.lit(False))
    nodes = placed.join(main.where("NOT filled"), "node").where("component = main").select("node", "doc_id", F.lit(False))
    return strays.unionAll(groups).unionAll(nodes).distinct()


def _stray_blocks(members: DataFrame) -> DataFrame:
    """Blocks in which the strays of each place meet all of its members."""
    counts = members.groupBy("place").agg(F.count("*").alias("members"), F.count_if("stray").alias("strays"))
    members = members.join(counts.where("strays > 0"), "place")
    blocks = lambda column: F.ceil(F.col(column) / NODE_MEMBERS).cast("int")
    own = lambda column: F.pmod(F.xxhash64("doc_id"), blocks(column)).cast("int")
    every = lambda column: F.explode(F.sequence(F.lit(0), blocks(column) - 1))
    asking = members.where("stray").select(
        "place", "doc_id", own("strays").alias("i"), every("members").alias("j"), F.lit(True).alias("asks"))
    asked = members.select(
        "place", "doc_id", every("strays").alias("i"), own("members").alias("j"), F.lit(False).alias("asks"))
    return asking.unionAll(asked).select(F.xxhash64("place", "i", "j").alias("block"), "asks", "doc_id")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked by similar shingle sets.

    Two documents are linked if their sets' intersection is at least
    ``percent`` per cent of their union; links are confirmed on full sets.
    Takes ``doc_id`` (not null) and ``text``; further columns are ignored.
    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``,
    where the component is its smallest member, which is the one kept.  Null,
    empty and white-space texts have no shingles and are linked with nothing.
    Rows that repeat a ``doc_id`` with the same text are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    signed = settle(texts.mapInArrow(_sign(shingle_words), SET_SCHEMA), "near-sets")
    same_set = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("first_id"), F.first("tokens").alias("tokens"), F.first("marks").alias("marks"))
    classes = settle(classes, "near-classes")
    tokens = classes.select(F.col("first_id").alias("doc_id"), "tokens")
    marks = classes.select(F.col("first_id").alias("doc_id"), "marks")

    roots = tokens.select(F.array(*(F.lit(t).cast("long") for t in range(TREES))).alias("nodes"), "*")
    members = _with_company(settle(roots.mapInArrow(_branch(*FIRST_LEVELS), NODE_SCHEMA), "near-nodes"))
    small, large = F.col("members") <= NODE_MEMBERS, F.col("members") > NODE_MEMBERS
    as_blocks = lambda nodes: nodes.select(F.col("node").alias("block"), F.lit(True).alias("asks"), "doc_id")
    blocks, links = as_blocks(members.where(small)), []
    rest = members.where(large)
    alike = settle(_alike(rest, marks), "near-alike")
    if not alike.isEmpty():
        # Near copies of one text would stay together down all levels, in more and more nodes.
        # Stored, since each of the next steps reads them.
        copies = settle(rest.join(alike, "node"), "near-copies")
        # The ids are stored, so that Spark knows how few they are and leaves all other texts where they are.
        copied = texts.join(settle(copies.select("doc_id").distinct(), "near-copies"), "doc_id", "left_semi")
        links.append(_links(copied, marks, _deal(copies), shingle_words, percent))
        placed, main = _grouped(copies, links[0])
        filled = main.where("filled")
        # The strays wait for the other blocks, so that the texts are fetched once for all.
        blocks = blocks.unionAll(_stray_blocks(_meetings(placed, filled)))
        rest = rest.join(filled, "node", "left_anti")
    for levels in NEXT_LEVELS:
        if rest.isEmpty():
            break
        places = rest.groupBy("doc_id").agg(F.collect_list("node").alias("nodes"))
        members = _with_company(settle(places.join(tokens, "doc_id").select("nodes", "doc_id", "tokens")
                                       .mapInArrow(_branch(*levels), NODE_SCHEMA), "near-nodes"))
        blocks, rest = blocks.unionAll(as_blocks(members.where(small))), members.where(large)
    unparted = not rest.isEmpty()
    links.append(_links(texts, marks, blocks.unionAll(_deal(rest)) if unparted else blocks, shingle_words, percent))
    if unparted:
        meetings = _meetings(*_grouped(rest, reduce(DataFrame.unionAll, links)))
        links.append(_links(texts, marks, _stray_blocks(meetings), shingle_words, percent))

    links = reduce(DataFrame.unionAll, links)
    found = connected_components(links)
    placed = classes.join(found, classes.first_id == found.id, "left").select(
        *same_set, F.coalesce("component", "first_id").alias("component_id"))
    return signed.join(placed, same_set, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))
