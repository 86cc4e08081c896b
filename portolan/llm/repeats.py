"""Removal of long repeated byte strings with a run-length index.

Every string of ``length`` bytes picks the smallest hash among its short
substrings as its anchor. Equal strings pick equal anchors, so they meet under
one key wherever they are. Neighbouring strings share their anchor and travel
as one piece of text; equal pieces are counted, not moved.

Only pieces that share an anchor but differ go through an index: a
run-compressed Burrows-Wheeler transform with the suffixes at its run ends
sampled. Matching statistics can rise only at those samples and otherwise fall
by one from byte to byte, so one pass over the samples and the text gives the
longest match of every position with any other, and thus all strings that
occur again.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from portolan.llm.common import map_batches, text_key, type_of
from portolan.sources.files import written

MATCH_BYTES = 200
#: Length of the substrings that anchors are chosen from.
ANCHOR_BYTES = 50
#: Pieces in one index on average, and the most different pieces of one anchor that go into an index.
GROUP_PIECES = 1000
ANCHOR_PIECES = 4000

#: Bits of a place in a slice. Equal strings must rank their hashes alike in slices of any size, so the width is fixed.
_PLACE_BITS = 32
_BASE = 0x9E3779B97F4A7C15
_SPANS = "array<struct<first:bigint,end:bigint>>"


@lru_cache(maxsize=4)
def _powers(n: int, base: int) -> np.ndarray:
    """``base ** 0`` to ``base ** (n - 1)``, modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def substring_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A well-mixed 64-bit hash of each ``size`` consecutive bytes."""
    room = 1 << len(data).bit_length()
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * _powers(room, _BASE)[:len(data)], out=total[1:])
    out = total[size:] - total[:-size]
    out *= _powers(room, pow(_BASE, -1, 1 << 64))[:len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` consecutive values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def anchored_pieces(data: np.ndarray, ends: np.ndarray, length: int = MATCH_BYTES):
    """``(first, count, lead, anchor)`` of the pieces of some texts that lie one after the other in ``data``.

    ``ends`` are the ends of the texts. A piece stands for ``count`` strings of
    ``length`` bytes, the first at ``first``, with the anchor ``lead`` bytes behind it; together they cover every such
    string of every text once.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    bits = np.uint64(_PLACE_BITS)
    hashes = substring_hashes(data, ANCHOR_BYTES)
    places = np.arange(len(hashes), dtype=np.uint64)
    lowest = sliding_minimum(hashes >> bits << bits | places, length - ANCHOR_BYTES + 1)
    at = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside, new = np.ones(len(at), bool), np.ones(len(at), bool)
    new[1:] = at[1:] != at[:-1]
    for end in ends[ends < len(data)].tolist():
        inside[max(0, end - length + 1):end] = False
        new[end:end + 1] = True
    first = np.flatnonzero(new & inside)
    past = np.append(np.flatnonzero(new | ~inside), len(at))
    count = past[np.searchsorted(past, first, side="right")] - first
    return first, count, at[first] - first, hashes[at[first]].view(np.int64)


def pieces_of(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """``(doc_id, first, count, lead, anchor, digest)`` for the pieces of every text."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            texts = batch["text"].cast(pa.binary()).fill_null(b"")
            ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64))
            data = b"".join(texts.to_pylist())
            first, count, lead, anchor = anchored_pieces(np.frombuffer(data, np.uint8), ends, length)
            owner = np.searchsorted(ends, first, side="right")
            begin = np.concatenate(([0], ends))[owner]
            stop = (first + count + length - 1).tolist()
            digest = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(first.tolist(), stop)), np.uint64, len(stop))
            return [batch["doc_id"].take(pa.array(owner)), pa.array(first - begin), pa.array(count), pa.array(lead), pa.array(anchor),
                    pa.array(digest.view(np.int64))]
        return work

    schema = f"doc_id {type_of(docs, 'doc_id')}, first int, count int, lead int, anchor bigint, digest bigint"
    return map_batches(docs.select("doc_id", "text"), schema, make, text="text")


class RunIndex:
    """Run-length compressed Burrows-Wheeler transform of some texts, with its run ends sampled.

    ``above`` and ``below`` are the suffixes on both sides of each border
    between two runs. Texts end in separators that are smaller than any byte
    and differ from each other.
    """

    def __init__(self, texts: list[bytes]):
        self.sizes = np.array([len(t) + 1 for t in texts])
        self.ends = np.cumsum(self.sizes)
        self.symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 1
        self.symbols[self.ends - 1] = 0
        self.left = np.repeat(self.ends, self.sizes) - np.arange(len(self.symbols))
        order = self._suffixes()
        before = self.symbols[order - 1]
        border = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] == 0)) + 1
        self.runs = len(border) + 1
        self.above, self.below = order[border - 1], order[border]

    def _suffixes(self) -> np.ndarray:
        """Starts of all suffixes in order; each step doubles the compared length."""
        n, reach = len(self.symbols), 7
        padded = np.concatenate((self.symbols, np.zeros(reach, np.int64)))
        key = np.zeros(n, np.int64)
        for k in range(reach):
            key = key << 9 | np.where(k < self.left, padded[k:k + n], 0)
        order = np.argsort(key)
        rank, open_ = np.empty(n, np.int64), np.arange(n)
        key = key[order]
        while True:
            # ``open_`` are places in ``order`` that are not settled yet; equal keys share the first place of their group.
            first = np.ones(len(open_), bool)
            first[1:] = key[1:] != key[:-1]
            group = open_[np.maximum.accumulate(np.where(first, np.arange(len(open_)), 0))]
            rank[order[open_]] = group
            alone = first & np.append(first[1:], True)
            open_, group = open_[~alone], group[~alone]
            here = order[open_]
            ended = reach >= self.left[here]
            ahead = np.where(ended, here - n, rank[np.minimum(here + reach, n - 1)])
            key = group * (2 * n) + ahead + n
            by = np.argsort(key)
            order[open_], key = here[by], key[by]
            if ended.all():
                return order
            reach *= 2

    def common_prefix(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the longest common prefix of suffix pairs."""
        done, open_ = np.zeros(len(a), np.int64), np.arange(len(a))
        most = np.minimum(self.left[a], self.left[b]) - 1
        padded = np.concatenate((self.symbols, np.zeros(32, np.int64))).astype(np.uint16)
        words = np.lib.stride_tricks.sliding_window_view(padded, 32)
        while len(open_):
            differ = words[a[open_] + done[open_]] != words[b[open_] + done[open_]]
            some = differ.any(axis=1)
            done[open_] += np.where(some, differ.argmax(axis=1), 32)
            open_ = open_[~some & (done[open_] < most[open_])]
        return np.minimum(done, most)

    def matching_statistics(self) -> np.ndarray:
        """For each position, the length of the longest string from there that starts elsewhere too."""
        common = self.common_prefix(self.above, self.below)
        reach = np.arange(len(self.symbols))
        for side in (self.above, self.below):
            np.maximum.at(reach, side, side + common)
        return np.maximum.accumulate(reach) - np.arange(len(self.symbols))

    def repeated(self, length: int) -> list[list[tuple[int, int]]]:
        """For each text, the ranges ``(first, end)`` of starts of ``length``-byte strings that start elsewhere too."""
        long = np.concatenate(([False], self.matching_statistics() >= length, [False]))
        edges = np.flatnonzero(long[1:] != long[:-1]).reshape(-1, 2)
        out: list[list[tuple[int, int]]] = [[] for _ in self.sizes]
        owner = np.searchsorted(self.ends, edges[:, 0], side="right")
        for text, (a, b) in zip(owner, edges - (self.ends - self.sizes)[owner][:, None]):
            out[text].append((int(a), int(b)))
        return out


def _with_bytes(docs: DataFrame, pieces: DataFrame, length: int) -> DataFrame:
    """``pieces`` with the text they stand for as ``data``."""
    rest = [c for c in pieces.columns if c != "doc_id"]
    lists = pieces.groupBy("doc_id").agg(F.collect_list(F.struct(*rest)).alias("pieces"))
    cut = F.transform("pieces", lambda p: F.struct(*[p[c].alias(c) for c in rest], F.substring(
        F.col("bytes"), p["first"] + 1, p["count"] + F.lit(length - 1)).alias("data")))
    text = docs.select("doc_id", F.encode("text", "UTF-8").alias("bytes"))
    return text.join(lists, "doc_id").select("doc_id", F.inline(cut))


def _indexed(pieces: DataFrame, length: int) -> DataFrame:
    """Strings repeated between different pieces of one anchor, as ``(doc_id, first, end)`` byte ranges.

    Whole anchors are dealt into groups of bounded size, with one index each.
    """
    kind = pieces.schema["doc_id"].dataType
    schema = to_arrow_schema(StructType([StructField("doc_id", kind), StructField("first", LongType()),
                                         StructField("end", LongType())]))

    def work(table: pa.Table) -> pa.Table:
        alone, begin, rows = table["n"].to_numpy() == 1, table["first"].to_numpy(), []
        for k, found in enumerate(RunIndex(table["data"].to_pylist()).repeated(length)):
            if alone[k]:
                rows += [(k, int(begin[k]) + a, int(begin[k]) + b + length - 1) for a, b in found]
        owner, first, end = (list(c) for c in zip(*rows)) if rows else ([], [], [])
        return pa.Table.from_arrays([table["doc_id"].combine_chunks().take(pa.array(owner, pa.int64())),
                                     pa.array(first, pa.int64()), pa.array(end, pa.int64())], schema=schema)

    groups = max(1, pieces.count() // GROUP_PIECES)
    return (pieces.select("doc_id", "first", "n", "data", F.pmod(F.xxhash64("anchor"), F.lit(groups)).alias("group"))
            .groupBy("group").applyInArrow(work, f"doc_id {kind.simpleString()}, first bigint, end bigint"))


def _narrowed(pieces: DataFrame, length: int) -> DataFrame:
    """As ``_indexed``, for anchors with too many different pieces for one index.

    The starts of a piece are cut into narrow ranges. All strings of a range
    share a core of text, which is the new key: a core seen once has no match,
    and where all texts around a core are equal, all their strings match. The
    rest is cut into single strings, each its own core.
    """
    found, rest = None, pieces.select("doc_id", "first", "count", "lead", "data")
    for width in (16, 1):
        lead, last = F.col("lead"), F.col("count") - 1
        ranges = F.transform(F.sequence(F.floor(-lead / width), F.floor((last - lead) / width)), lambda j: F.struct(
            F.greatest(j * width + lead, F.lit(0)).cast("int").alias("low"),
            F.least(j * width + lead + width - 1, last).cast("int").alias("high"),
            F.md5(F.substring(F.col("data"), (j * width + lead + width).cast("int"), F.lit(length - width + 1))).alias("core")))
        parts = rest.select("*", F.explode(ranges).alias("r")).select(
            "doc_id", (F.col("first") + F.col("r.low")).alias("first"), (F.col("r.high") - F.col("r.low") + 1).alias("count"),
            (lead - F.col("r.low")).alias("lead"), "r.core",
            F.substring("data", F.col("r.low") + 1, F.col("r.high") - F.col("r.low") + F.lit(length)).alias("data"))
        parts = written(parts.withColumn("text_hash", F.xxhash64("data")), "narrowed")
        cores = parts.groupBy("core").agg(F.count(F.lit(1)).alias("seen"), F.min("text_hash").alias("a"),
                                          F.max("text_hash").alias("b")).where("seen > 1")
        again = parts.join(cores, "core")
        equal = again.where("a = b").select("doc_id", F.col("first").cast("bigint"),
                                            (F.col("first") + F.col("count") + F.lit(length - 1)).cast("bigint").alias("end"))
        found = equal if found is None else found.unionByName(equal)
        rest = again.where("a != b").select("doc_id", "first", "count", "lead", "data")
    return found


def repeated_ranges(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """``(doc_id, first, end)``: byte ranges that strings of ``length`` bytes found elsewhere cover; they may overlap."""
    pieces = written(pieces_of(docs, length), "pieces")
    anchors = pieces.groupBy("anchor").agg(F.count(F.lit(1)).alias("seen")).where("seen > 1").select("anchor")
    shared = written(pieces.join(anchors, "anchor"), "shared-pieces")
    one = F.min(F.struct("doc_id", "first", "count", "lead")).alias("one")
    distinct = written(shared.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("n"), one), "distinct-pieces")
    copied = shared.join(distinct.where("n > 1").select("anchor", "digest"), ["anchor", "digest"]).select(
        "doc_id", F.col("first").cast("bigint"), (F.col("first") + F.col("count") + F.lit(length - 1)).cast("bigint").alias("end"))
    mixed = distinct.groupBy("anchor").agg(F.count(F.lit(1)).alias("texts"), F.min("n").alias("least")).where(
        "texts > 1 and least = 1")
    edges = written(_with_bytes(docs, distinct.join(mixed, "anchor").select("one.*", "anchor", "n", "texts"), length), "edge-pieces")
    crowded = F.col("texts") > ANCHOR_PIECES
    return (copied.unionByName(_indexed(edges.where(~crowded), length))
            .unionByName(_narrowed(edges.where(crowded), length)))


def remove_repeats(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """Cut out every byte covered by a ``length``-byte string that also starts anywhere else.

    Texts are UTF-8 bytes, NULL being empty; matches never cross documents.
    All strings are judged on the input, so no copy stays. Returns
    ``(doc_id, n_bytes, removed, kept)``: ``removed`` holds the maximal runs
    as ``(first, end)`` and ``kept`` the remaining bytes. Texts that share an
    id, or have none, are told apart; rows repeated whole are copies of each
    other.
    """
    texts = docs.select(text_key(docs).alias("doc_id"), "text")
    ranges = repeated_ranges(texts, length).groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.struct("first", "end"))).alias("ranges"))

    def make():
        def work(batch: pa.RecordBatch) -> list:
            removed, kept, sizes = [], [], []
            for text, ranges in zip(batch["text"].cast(pa.binary()).fill_null(b"").to_pylist(), batch["ranges"].to_pylist()):
                runs: list[dict] = []
                for r in ranges or ():
                    if runs and r["first"] <= runs[-1]["end"]:
                        runs[-1]["end"] = max(runs[-1]["end"], r["end"])
                    else:
                        runs.append(r)
                borders = [0, *(x for r in runs for x in (r["first"], r["end"])), len(text)]
                removed.append(runs)
                kept.append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
                sizes.append(len(text))
            return [pc.struct_field(batch["doc_id"], "doc_id"), sizes, removed, kept]
        return work

    joined = texts.join(ranges, "doc_id", "left")
    return map_batches(joined, f"doc_id {type_of(docs, 'doc_id')}, n_bytes bigint, removed {_SPANS}, kept binary", make, text="text")


def repeat_report(docs: DataFrame, length: int = MATCH_BYTES) -> DataFrame:
    """How much of each document repeats elsewhere, and a digest of what is left."""
    size = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["first"])
    return remove_repeats(docs, length).select(
        "doc_id", "n_bytes", size.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
