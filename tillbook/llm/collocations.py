"""Phrases whose words stand together more often than apart.

Phrases are mined level by level: words, then pairs of frequent words, then
triples of frequent pairs.  A word's id is a hash of its language and its bytes;
all different words are compared once, and the hash is changed if two share an id.

Pairs and triples are counted in counting quotient filters.  An n-gram's ids are
packed side by side and permuted so that the first one becomes evenly spread;
as this can be undone, the filter holds no n-gram twice and mixes up none.  The
leading bits of the permuted n-gram are its quotient, all others the remainder.
Every task keeps a filter sorted by both and hands over its entries by quotient,
packed; filters from all tasks are then merged quotient by quotient.

What may be left out of a level is known by bitmaps of fixed size at most: over
huge corpora they fill up and let rare n-grams through, which costs time but
changes no result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.plans.staging import stage

MIN_COUNT = 10
TOP = 2_000
COVERED = 50
UNKNOWN = "und"

BLOCK = 1 << 21  # bytes of text cut into words at a time
CAPACITY = 1 << 21  # n-grams in a task's filter before it is handed over
RANGE = 1 << 20  # words of the corpus per quotient, which bounds what one merge holds
MOST_BITS = 27  # a bitmap takes 16 MB at most
_SEGMENT = 15  # bits of positions in one of Spark's bitmaps

_KIND = np.zeros(256, np.uint8)  # 0 in words, 1 between words, 2 between pieces
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _mix(x: np.ndarray) -> np.ndarray:
    """An even spread of 64-bit numbers; different numbers stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _factors(n: int, seed: int) -> np.ndarray:
    return _mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(seed))


class Words:
    """The words of a block of text in one language, as ids and pieces."""

    def __init__(self, block: bytes, lang: int, seed: int):
        raw = np.frombuffer(block, np.uint8)
        kind = _KIND[raw]
        inside = kind == 0
        edges = np.flatnonzero(np.diff(np.r_[False, inside, False].view(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text = _LOWER[raw]
        self.pieces = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        lengths = self.ends - self.starts
        first = np.cumsum(lengths) - lengths
        if not len(first):
            self.ids = np.zeros(0, np.uint64)
            return
        place = np.arange(int(lengths.sum()), dtype=np.int32) - np.repeat(first, lengths).astype(np.int32)
        values = _factors(int(lengths.max()), seed)[place] * (self.text[inside].astype(np.uint64) + np.uint64(1))
        self.ids = _mix(np.add.reduceat(values, first) + np.uint64(lang))

    def word(self, i: int) -> str:
        return self.text[self.starts[i] : self.ends[i]].tobytes().decode("utf-8", "replace")


def _cut(data: bytes):
    """Blocks of about `BLOCK` bytes that end between pieces."""
    at = 0
    while at < len(data):
        end = at + BLOCK
        while end < len(data):
            ahead = np.flatnonzero(_KIND[np.frombuffer(data[end : end + BLOCK], np.uint8)] == 2)
            if len(ahead):
                end += int(ahead[0]) + 1
                break
            end += BLOCK
        yield data[at:end]
        at = end


def _blocks(batch: pa.RecordBatch, seed: int):
    """(language, words) of the texts of a batch, block by block."""
    langs, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
    together: dict[str, list[bytes]] = {}
    for lang, text in zip(langs, texts):
        if text:
            together.setdefault(lang, []).append(text.encode("utf-8", "replace"))
    for lang, parts in together.items():
        name = np.frombuffer(lang.encode("utf-8", "replace"), np.uint8).astype(np.uint64) + np.uint64(1)
        number = int(_mix((name * _factors(len(name), seed + 1)).sum(keepdims=True, dtype=np.uint64))[0])
        for block in _cut(b"\n".join(parts)):
            yield lang, Words(block, number, seed)


def permute(grams: np.ndarray) -> np.ndarray:
    """N-grams, one row per place, with the first id replaced by an even spread
    that depends on all of them."""
    out = grams.copy()
    for place in range(1, len(grams)):
        out[0] += _mix(grams[place] + np.uint64(place))
    return out


def restore(keys: np.ndarray) -> np.ndarray:
    """What `permute` was given."""
    out = keys.copy()
    for place in range(1, len(keys)):
        out[0] -= _mix(keys[place] + np.uint64(place))
    return out


def merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct permuted n-grams in order, and the sums of their counts."""
    if not len(counts):
        return keys, counts
    order = np.argsort(keys[0])
    last = keys[:, order]
    fresh = np.r_[True, (last[:, 1:] != last[:, :-1]).any(axis=0)]
    if (fresh[1:] & (last[0, 1:] == last[0, :-1])).any():  # the first part alone does not tell all apart
        order = np.lexsort(keys[::-1])
        last = keys[:, order]
        fresh = np.r_[True, (last[:, 1:] != last[:, :-1]).any(axis=0)]
    keys, counts, first = last, counts[order], np.flatnonzero(fresh)
    return keys[:, first], np.add.reduceat(counts, first)


def pack(keys: np.ndarray, counts: np.ndarray, bits: int) -> list[tuple[int, int, bytes, bytes]]:
    """A sorted filter as (quotient, entries, remainders, counts), a row per quotient.

    Remainders lack the quotient's whole bytes; counts take as many bytes as the
    largest one needs."""
    quotients = (keys[0] >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.flatnonzero(np.r_[True, quotients[1:] != quotients[:-1], True]) if len(counts) else [0]
    rows = []
    for a, b in zip(cuts[:-1], cuts[1:]):
        lead = np.ascontiguousarray(keys[0, a:b]).astype("<u8").view(np.uint8).reshape(-1, 8)[:, : 8 - bits // 8]
        rest = keys[1:, a:b].astype("<u8").tobytes()
        narrow = counts[a:b].astype(np.min_scalar_type(int(counts[a:b].max())))
        rows.append((int(quotients[a]), int(b - a), lead.tobytes() + rest, narrow.tobytes()))
    return rows


def unpack(row: tuple[int, int, bytes, bytes], places: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    quotient, entries, remainders, counts = row
    width = 8 - bits // 8
    lead = np.zeros((entries, 8), np.uint8)
    lead[:, :width] = np.frombuffer(remainders, np.uint8, entries * width).reshape(-1, width)
    first = lead.view("<u8")[:, 0]
    if width < 8:  # the quotient's whole bytes
        first = first | np.uint64(quotient >> bits % 8 << 8 * width)
    rest = np.frombuffer(remainders, "<u8", offset=entries * width).reshape(places - 1, entries)
    return np.vstack([first[None], rest]), np.frombuffer(counts, f"u{len(counts) // entries}").astype(np.int64)


def _holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether keys may be among those of a bitmap."""
    at = keys >> np.uint64(64 - 3 - (len(bitmap).bit_length() - 1))
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _bitmap(keys: DataFrame) -> np.ndarray:
    """A bitmap of 16 bits or more per key of the column `key`, unless that passes
    the largest size."""
    bits = min(MOST_BITS, max(_SEGMENT + 1, (16 * keys.count()).bit_length()))
    at = F.shiftrightunsigned("key", 64 - bits)
    parts = keys.groupBy(F.shiftright(at, _SEGMENT).alias("part")).agg(
        F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << _SEGMENT) - 1))).alias("bits")
    )
    size = 1 << (_SEGMENT - 3)
    whole = np.zeros(1 << (bits - 3), np.uint8)
    for row in parts.collect():
        whole[row["part"] * size : (row["part"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return whole


def _count_words(texts: DataFrame, seed: int) -> DataFrame:
    """(lang, word, key, n) for every word of a language."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("key", pa.int64()), ("n", pa.int64())])

    def count(batches):
        for batch in batches:
            for lang, words in _blocks(batch, seed):
                ids, first, n = np.unique(words.ids, return_index=True, return_counts=True)
                names = [words.word(i) for i in first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(ids), pa.string()), pa.array(names, pa.string()), pa.array(ids.view(np.int64)),
                     pa.array(n.astype(np.int64))], schema=schema,
                )

    found = texts.mapInArrow(count, "lang string, word string, key long, n long")
    return found.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def _count_grams(texts: DataFrame, places: int, known: np.ndarray, bits: int, min_count: int, seed: int) -> DataFrame:
    """(id1, id2, ..., key, n) for the n-grams of `places` words that occur
    `min_count` times or more; `known` tells which parts one word shorter may do so."""
    packed = "quotient long, entries long, remainders binary, counts binary"
    schema = pa.schema([("quotient", pa.int64()), ("entries", pa.int64()), ("remainders", pa.binary()), ("counts", pa.binary())])

    def hand_over(grams):
        keys = np.hstack([np.zeros((places, 0), np.uint64), *grams])
        columns = list(zip(*pack(*merge(permute(keys), np.ones(keys.shape[1], np.int64)), bits))) or [()] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def count(batches):
        grams, held = [], 0
        for batch in batches:
            for _, words in _blocks(batch, seed):
                n = len(words.ids) - places + 1
                if n <= 0:
                    continue
                rows = np.stack([words.ids[i : i + n] for i in range(places)])
                whole = words.pieces[:n] == words.pieces[places - 1 :]
                for part in (rows[:-1], rows[1:]):
                    whole[whole] = _holds(known, permute(part[:, whole])[0])
                grams.append(rows[:, whole])
                held += grams[-1].shape[1]
                if held >= CAPACITY:
                    yield hand_over(grams)
                    grams, held = [], 0
        yield hand_over(grams)

    names = [f"id{i + 1}" for i in range(places)]

    def merge_quotient(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [unpack(row, places, bits) for row in rows.itertuples(index=False, name=None)]
        keys, counts = merge(np.hstack([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        often = counts >= min_count
        keys, counts = keys[:, often], counts[often]
        out = pd.DataFrame(restore(keys).view(np.int64).T, columns=names)
        return out.assign(key=keys[0].view(np.int64), n=counts)

    columns = ", ".join(f"{name} long" for name in [*names, "key", "n"])
    return texts.mapInArrow(count, packed).groupBy("quotient").applyInPandas(merge_quotient, columns)


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts up to 10 ** 15."""
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(
    docs: DataFrame, folder: str, min_count: int = MIN_COUNT, top: int = TOP, covered: int = COVERED,
    lang_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """The best phrases of two and three words in each language: (lang, rank,
    phrase, a, l, r, n, score).

    Phrases lie within pieces between `.,;:!?` and line ends; A-Z are lower-cased.
    Of `n` words, the phrase starts at `a`, `min_count` or more.  It is cut where its
    parts, which occur `l` and `r` times, make the lowest score, a million times
    a * a / (l * r), at the first such place.  Pairs inside a triple that occurs at
    least `covered` percent as often are left out.  The `top` by score stay, then by
    `a`, then by text.

    Null texts have no words, null languages are `und`, and repeated rows count each
    time.  Other columns are not read.  `folder` must be new and shared; counts are kept there."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit(UNKNOWN)).alias("lang"), F.col(text_col).alias("text"))
    seed = 0
    while True:
        words = stage(_count_words(texts, seed), f"{folder}/words-{seed}")
        if words.groupBy("key").agg(F.count("*").alias("words")).where("words > 1").isEmpty():
            break
        seed += 2  # two words share an id
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    often = words.where(F.col("n") >= min_count)
    size = totals.agg(F.sum("total")).first()[0] or 0
    bits = max(4, (size // RANGE).bit_length())
    pairs = stage(_count_grams(texts, 2, _bitmap(often), bits, min_count, seed), f"{folder}/pairs")
    triples = stage(_count_grams(texts, 3, _bitmap(pairs), bits, min_count, seed), f"{folder}/triples")

    def word(place):
        return often.select(
            "lang" if place == 1 else F.lit(None).alias("-"), F.col("word").alias(f"word{place}"),
            F.col("key").alias(f"id{place}"), F.col("n").alias(f"n{place}"),
        ).drop("-")

    named = pairs.drop("key").join(word(1), "id1").join(word(2), "id2")
    named = stage(named, f"{folder}/named")
    parts = F.inline(F.array(*(F.struct(F.col(a).alias("id1"), F.col(b).alias("id2"), "n") for a, b in (("id1", "id2"), ("id2", "id3")))))
    around = triples.select(parts).groupBy("id1", "id2").agg(F.max("n").alias("around"))
    two = (
        named.join(around, ["id1", "id2"], "left")
        .where(F.coalesce(100 * F.col("around") < covered * F.col("n"), F.lit(True)))
        .select("lang", F.concat_ws(" ", "word1", "word2").alias("phrase"), F.col("n").alias("a"), F.col("n1").alias("l"),
                F.col("n2").alias("r"))
        .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    )
    left = named.withColumnRenamed("n", "n12").drop("n2")
    right = named.select(
        F.col("id1").alias("id2"), F.col("id2").alias("id3"), F.col("n").alias("n23"), F.col("word2").alias("word3"),
        F.col("n2").alias("n3"),
    )
    cut = [
        F.struct(_score(F.col("a"), F.col(a), F.col(b)).alias("score"), F.lit(k).alias("k"), F.col(a).alias("l"), F.col(b).alias("r"))
        for k, (a, b) in enumerate([("n1", "n23"), ("n12", "n3")])
    ]
    three = (
        triples.select("id1", "id2", "id3", F.col("n").alias("a")).join(left, ["id1", "id2"]).join(right, ["id2", "id3"])
        .withColumn("cut", F.array_min(F.array(*cut)))
        .select("lang", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = two.unionByName(three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
