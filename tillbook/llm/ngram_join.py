"""Joining documents whose word shingles overlap, and grouping them.

Documents are sets of five-word shingles; two link if the Jaccard similarity of
their sets is 0.75 or more.  The join never looks at all pairs:

1. Equal sets are one point.  Its shingles are hashed into groups, and the
   number in each group is a coordinate.  Two sets share at most the sum of the
   smaller coordinate of each group.
2. Points meet under the lowest hashes of their sets.  Sets that are 0.75 alike
   share none of their twelve lowest with a probability under 0.25 ** 12, one in
   17 million; sets of up to 44 shingles always share one.
3. Under a hash, points sorted by size are packed into the leaves of an R-tree.
   A leaf's upper corner bounds what its points can share with another leaf's,
   so most leaves are passed over unread.
4. Surviving pairs are verified on their shingles.

Links are searched in waves, from near to far in the order of sizes.  Points
that are already connected need no further link between them, so a large group
of near copies costs a few links each, not one for every pair, while pairs that
are not connected are all looked at in the end.

A hash that very many points share is dealt over chunks of bounded size.  The
first wave brings the hash's first point to every chunk; the last ones, when
each chunk is done, bring chunks together two by two.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.plans.staging import stage

WORDS = 5
KEYS = 12
GROUPS = 256
LEAF = 16
#: Smallest similarity, in hundredths.
SIMILARITY = 75
#: How much farther each wave after the first looks.
REACH = 8
#: Points under one key that a task holds at a time, on average.
CHUNK = 1 << 14
PAIRS = 4096  # pairs whose group counts are compared at a time
WORD_HASHES = 1 << 16  # hashes of words that a task remembers
SLOTS = 1 << 24  # bits of the filter for documents to verify, at most 2 MB

#: Group counts are stored in a byte, rounded up to one of these levels, so
#: that sums of minima still bound the overlap.
LEVELS = np.unique(np.r_[np.arange(128), np.ceil(128 * 1.13 ** np.arange(1, 129))]).astype(np.int32)
_END = np.iinfo(np.int64).max  # fills up short key lists


class _WordHashes(dict):
    """64-bit hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_HASHES:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, hashes: dict) -> np.ndarray:
    """Sorted distinct hashes of a text's five-word shingles, A-Z in lower case;
    of the whole text if it has fewer words; none without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.int64)
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(ids))
    total = np.full(len(ids) - size + 1, size, np.uint64)
    for i in range(size):
        total = _mixed(total + ids[i : len(ids) - size + 1 + i])
    return np.unique(total.view(np.int64))


def _sketch(found: np.ndarray) -> tuple[int, list[int], bytes, bytes]:
    """Size, lowest hashes, group counts and the lowest hashes again as bytes."""
    keys = found[:KEYS]
    counts = np.searchsorted(LEVELS, np.bincount(found & (GROUPS - 1), minlength=GROUPS)).astype(np.uint8)
    padded = np.full(KEYS, _END, np.int64)
    padded[: len(keys)] = keys
    return len(found), keys.tolist(), counts.tobytes(), padded.tobytes()


def sketch_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n, set_sum, set_mix, keys, counts, low): what the join needs of each document.

    `set_sum` and `set_mix` are two sums over the set, equal for equal sets."""
    kind = dict(docs.dtypes)[id_col]

    def sketch(batches):
        hashes = _WordHashes()
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = shingles(text.as_py(), hashes)
                total = int(found.sum()), int(_mixed(found.view(np.uint64)).sum().view(np.int64))
                size, keys, counts, low = _sketch(found)
                rows.append((size, *total, keys, counts, low))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            columns = zip(*rows) if rows else [()] * len(types)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "n", "set_sum", "set_mix", "keys", "counts", "low"],
            )

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        sketch, f"id {kind}, n long, set_sum long, set_mix long, keys array<long>, counts binary, low binary"
    )


class _Points:
    """Points under one or more keys, by key and size, as arrays."""

    def __init__(self, rows: pd.DataFrame):
        self.id, self.part, self.n = (rows[c].to_numpy() for c in ("id", "part", "n"))
        self.key, self.cell, self.chunk = (rows[c].to_numpy() for c in ("key", "cell", "chunk"))
        self.counts = LEVELS[np.frombuffer(b"".join(rows["counts"]), np.uint8).reshape(-1, GROUPS)]
        self.low = np.frombuffer(b"".join(rows["low"]), np.int64).reshape(-1, KEYS)

    def may_link(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """Which pairs (i, j) are unconnected, can be similar enough by their
        group counts, and have no lower key under which they meet too."""
        keep = self.part[i] != self.part[j]
        i, j = i[keep], j[keep]
        shared = np.empty(len(i), np.int64)
        for at in range(0, len(i), PAIRS):
            some = slice(at, at + PAIRS)
            shared[some] = np.minimum(self.counts[i[some]], self.counts[j[some]]).sum(axis=1)
        shared = np.minimum(shared, np.minimum(self.n[i], self.n[j]))
        close = (100 + SIMILARITY) * shared >= SIMILARITY * (self.n[i] + self.n[j])
        i, j = i[close], j[close]
        lower = (self.low[i][:, :, None] == self.low[j][:, None, :]) & (self.low[i] < self.key[i][:, None])[:, :, None]
        first = ~lower.any(axis=(1, 2))
        return np.stack([i[first], j[first]], axis=1)


def _first_wave(points: _Points) -> np.ndarray:
    """Every point with the first one under its key, which leads each of the key's cells."""
    changes = (points.key[1:] != points.key[:-1]) | (points.cell[1:] != points.cell[:-1])
    starts = np.flatnonzero(np.r_[True, changes])
    heads = np.repeat(starts, np.diff(np.r_[starts, len(points.key)]))
    return points.may_link(heads, np.arange(len(points.key)))


def _leaf_wave(points: _Points, near: int, far: int):
    """Pairs in one cell whose leaves are `near` to `far` - 1 leaves apart."""
    size = len(points.n)
    starts = np.arange(0, size, LEAF)
    corner = np.maximum.reduceat(points.counts, starts)
    least, most = points.n[starts], points.n[np.r_[starts[1:], size] - 1]
    inner, outer = (x.ravel() for x in np.indices((LEAF, LEAF)))
    for apart in range(near, min(far, len(starts))):
        a = np.arange(len(starts) - apart)
        a = a[100 * most[a] >= SIMILARITY * least[a + apart]]
        if not len(a):
            return  # sizes only grow further apart
        shared = np.minimum(corner[a], corner[a + apart]).sum(axis=1, dtype=np.int64)
        a = a[(100 + SIMILARITY) * shared >= SIMILARITY * (least[a] + least[a + apart])]
        for some in np.array_split(a, len(a) // 256 + 1):
            i = (some[:, None] * LEAF + inner).ravel()
            j = ((some[:, None] + apart) * LEAF + outer).ravel()
            keep = (j < size) & (i < j)
            yield points.may_link(i[keep], j[keep])


def _chunk_wave(points: _Points):
    """Pairs between the two chunks that meet in one cell."""
    for some in _leaf_wave(points, 0, len(points.n)):
        yield some[points.chunk[some[:, 0]] != points.chunk[some[:, 1]]]


def _by_cell(batches):
    """Rows of whole cells from batches sorted by key and cell."""
    held = []
    for rows in batches:
        if not len(rows):
            continue
        end = rows[["key", "cell"]].iloc[-1]
        last = ((rows["key"] == end["key"]) & (rows["cell"] == end["cell"])).to_numpy()
        if last.all() and (not held or held[0][["key", "cell"]].iloc[-1].equals(end)):
            held.append(rows)
            continue
        yield pd.concat([*held, rows[~last]])
        held = [rows[last]]
    if held:
        yield pd.concat(held)


def _cells(unit: int, near: int, far: int):
    """The cells of its key in which a point takes part in a wave."""
    chunks = F.ceil(F.col("size") / CHUNK)
    if not far:
        leads = F.col("id") == F.col("first_id")
        return F.when(leads, F.sequence(F.lit(0).cast("long"), chunks - 1)).otherwise(F.array("chunk"))
    if unit == LEAF:
        return F.array("chunk")

    def meeting(other):
        return F.least("chunk", other) * chunks + F.greatest("chunk", other)

    apart = F.filter(F.sequence(F.lit(near).cast("long"), F.lit(far - 1).cast("long")), lambda d: 2 * d <= chunks)
    others = F.transform(apart, lambda d: F.array(
        meeting(F.pmod(F.col("chunk") + d, chunks)), meeting(F.pmod(F.col("chunk") - d, chunks))
    ))
    return F.array_distinct(F.flatten(others))


def candidate_pairs(points: DataFrame, unit: int, near: int, far: int) -> DataFrame:
    """Pairs (a, b) of ids to verify, from rows of points under their keys.

    The first wave (`far` 0) pairs each point with its key's first; the others
    pair those whose leaves (`unit` LEAF, within a chunk) or chunks (`unit`
    CHUNK) are `near` to `far` - 1 apart."""
    kind = dict(points.dtypes)["id"]

    def pairs(batches):
        for rows in _by_cell(batches):
            if far == 0:
                points = _Points(rows)
                found = [(points, _first_wave(points))]
            else:
                cells = (_Points(cell) for _, cell in rows.groupby(["key", "cell"], sort=False))
                found = (
                    (p, some) for p in cells for some in (_leaf_wave(p, near, far) if unit == LEAF else _chunk_wave(p))
                )
            for p, some in found:
                if len(some):
                    yield pd.DataFrame({"a": p.id[some[:, 0]], "b": p.id[some[:, 1]]})

    dealt = points.withColumn("chunk", F.pmod(F.xxhash64("id"), F.ceil(F.col("size") / CHUNK)))
    dealt = dealt.withColumn("cell", F.explode(_cells(unit, near, far))).drop("size", "first_id")
    return (
        dealt.repartition("key", "cell").sortWithinPartitions("key", "cell", "n", "id")
        .mapInPandas(pairs, f"a {kind}, b {kind}").where("a <> b")
    )


def verify_pairs(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, folder: str) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough.

    Only texts of documents in pairs are cut into shingles.  They are told by a
    bit filter of fixed size, which may let others through but misses none."""
    slot = F.pmod(F.xxhash64("id"), F.lit(SLOTS))
    bits = (
        pairs.select(F.explode(F.array("a", "b")).alias("id")).select(slot.alias("slot"))
        .groupBy((F.col("slot") / 32).cast("int").alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(slot % 32 as int)))").alias("bits"))
        .toPandas()
    )
    words = np.zeros(SLOTS // 32, np.int64)
    words[bits["word"]] = bits["bits"]
    wanted = docs.sparkSession.sparkContext.broadcast(words.astype(np.uint32))
    kind = dict(docs.dtypes)[id_col]

    def sets(batches):
        hashes = _WordHashes()
        for batch in batches:
            slots = batch.column("slot").to_numpy()
            batch = batch.filter(pa.array((wanted.value[slots >> 5] >> (slots & 31).astype(np.uint32) & 1).astype(bool)))
            found = [shingles(t.as_py(), hashes).astype("<i8").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())], ["id", "shingles"])

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    known = stage(
        named.withColumn("slot", slot).mapInArrow(sets, f"id {kind}, shingles binary"), f"{folder}/shingles"
    )

    @F.pandas_udf("boolean")
    def linked(a: pd.Series, b: pd.Series) -> pd.Series:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x, "<i8"), np.frombuffer(y, "<i8")
            both = np.concatenate([x, y])
            both.sort(kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            out.append(100 * shared >= SIMILARITY * (len(both) - shared))
        return pd.Series(out, dtype=bool)

    left = known.select(F.col("id").alias("a"), F.col("shingles").alias("__a"))
    right = known.select(F.col("id").alias("b"), F.col("shingles").alias("__b"))
    return pairs.join(left, "a").join(right, "b").where(linked("__a", "__b")).select("a", "b").distinct()


def connect(links: DataFrame, folder: str) -> DataFrame:
    """(id, part) for every id in `links` (a, b): the smallest id it is connected to.

    Alternates two steps, each of which hangs ids on the smallest one they know:
    neighbours above an id, then neighbours below it, until only one star per
    component remains.  Rounds are stored in `folder`."""

    edges, step = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), 0
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stage(large.where("a <> b").distinct(), f"{folder}/large-{step}")
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stage(small.union(lowest.select("a", "low")).distinct(), f"{folder}/small-{step}")
        # In a star, ids hang on one other, which hangs on none.
        hung = edges.select("a", F.lit(1).alias("n")).union(edges.select("b").distinct().select("b", F.lit(1)))
        if hung.groupBy("a").agg(F.sum("n").alias("n")).where("n > 1").isEmpty():
            break
        step += 1
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("part")).union(roots.select("b", "b"))


def group_documents(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of `docs`.

    `component_id` is the smallest id reachable by links, the document's own
    included.  Texts that are null or have no word have no shingles and link
    with nothing.  Rows with one id count as one document with the texts of all;
    rows without id link with nothing and have a null component.  Other columns
    are not read.  Intermediate tables go to `folder`, a new one on shared storage."""
    sketches = stage(sketch_documents(docs, id_col, text_col), f"{folder}/sketches")
    same = ["n", "set_sum", "set_mix"]
    points = stage(
        sketches.where("n > 0 and id is not null").groupBy(*same)
        .agg(F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("keys", "counts", "low"))),
        f"{folder}/points",
    )
    parts = None
    wave, unit, near, far = 0, LEAF, 0, 0
    while True:
        placed = points.withColumn("part", F.col("id")) if parts is None else (
            points.join(parts, "id", "left").withColumn("part", F.coalesce("part", "id"))
        )
        keyed = placed.select("id", "part", "n", F.explode("keys").alias("key"))
        # Keys whose points are not all connected yet, and reach this far or over several chunks.
        reach = min(near * LEAF, CHUNK) if unit == LEAF else near * CHUNK
        unconnected = keyed.groupBy("key").agg(
            F.count("*").alias("size"), F.min("part").alias("low"), F.max("part").alias("high"),
            F.min(F.struct("n", "id"))["id"].alias("first_id"),
        ).where((F.col("low") < F.col("high")) & (F.col("size") > reach))
        rows = keyed.join(unconnected.select("key", "size", "first_id"), "key").join(points.select("id", "counts", "low"), "id")
        at = f"{folder}/wave-{wave}"
        rows = stage(rows, f"{at}/points")
        largest = rows.agg(F.max("size")).first()[0]
        if largest is None:
            break
        pairs = stage(candidate_pairs(rows, unit, near, far), f"{at}/pairs")
        if not pairs.isEmpty():
            found = stage(verify_pairs(pairs, docs, id_col, text_col, at), f"{at}/links")
            if not found.isEmpty():
                known = found if parts is None else found.union(parts.where("id <> part").select("id", "part"))
                parts = stage(connect(known, at), f"{at}/parts")
        # Twice the average is more than any chunk holds.
        done = far and far * unit >= (min(largest, 2 * CHUNK) if unit == LEAF else largest)
        if done and (unit == CHUNK or largest <= CHUNK):
            break
        wave += 1
        unit, near, far = (CHUNK, 1, 2) if done else (unit, far, max(2, far * REACH))
    ids = points.select(*same, F.col("id").alias("part_id"))
    if parts is not None:
        ids = ids.join(parts.withColumnRenamed("id", "part_id"), "part_id", "left").withColumn(
            "part_id", F.coalesce("part", "part_id")
        ).drop("part")
    return sketches.select("id", *same).join(ids, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("part_id", "id")).alias("component_id"),
    )
