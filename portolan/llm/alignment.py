"""Alignment of two tokenizers: which tokens of one end where tokens of the other end.

Each task encodes a slice of texts with both tokenizers and stays in Arrow
columns from there: token lists are flattened with the number of their
document, cumulative sums of token lengths give byte offsets, and a hash join
on document and end offset finds the tokens that end together. Those ends cut
both token sequences into groups over the same bytes. The pairs of each slice
are counted in the task; Spark only merges the counts.

How often a pair occurs in the corpus is then brought back to each document.
Pairs that make up at least one link in ``COMMON`` are few by definition (at
most ``COMMON``), so tasks look them up in a broadcast array. All other pairs
are rare, so a join by pair spreads them evenly.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portolan.llm.common import map_batches, type_of
from portolan.llm.packing import _byte_letters
from portolan.sources.files import written

#: Pairs with at least one in so many links are looked up in tasks; there are at most so many of them.
COMMON = 100_000

#: Words whose ids a Python worker remembers for each tokenizer.
CACHE_WORDS = 500_000

#: How byte-level tokenizers split a text before they merge bytes.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The fast byte encoder gives up on longer runs of white space.
_LONG_BLANK = re.compile(r"\s{2000}")
#: No token spans a space after a word, so both tokenizers can take a text apart there.
_WORD_END = re.compile(r"(?<=\S) ")


class _Words(dict):
    """32-bit ids of a space and a word, encoded when first looked up."""

    by_word = True

    def __missing__(self, word: str) -> bytes:
        found = self[word] = self.ids(word)
        return found

    def encode(self, text: str, words: list[str]) -> bytes:
        """Ids of a space and ``text``, which ``words`` holds taken apart."""
        if not self.by_word:
            return self.ids(text)
        if len(self) > CACHE_WORDS:
            self.clear()
        return b"".join(map(self.__getitem__, words))


class ByteTokens(_Words):
    """A byte-level tokenizer, given as its JSON definition.

    Merges are run by rank. That is the tokenizer's own order where ids follow
    its merges and nothing else changes the text; any other definition, and
    any word with a very long run of white space, goes to the tokenizer itself.
    """

    def __init__(self, definition: str):
        super().__init__()
        value = {letter: byte for byte, letter in enumerate(_byte_letters())}
        parts = json.loads(definition)
        self.whole = Tokenizer.from_str(definition)
        self.whole.encode_special_tokens = True
        special = {t["content"] for t in parts["added_tokens"]}
        self.bytes_of = {i: bytes(value[c] for c in token) for token, i in self.whole.get_vocab().items() if token not in special}
        vocab, merges = parts["model"]["vocab"], parts["model"]["merges"]
        made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        self.by_word = (parts["normalizer"] is None and all(a < b for a, b in zip(made, made[1:])) and parts["pre_tokenizer"] == {
            "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True})
        self.fast = tiktoken.Encoding("bytes", pat_str=_SPLIT, special_tokens={}, mergeable_ranks={
            b: i for i, b in self.bytes_of.items()}) if self.by_word else None

    def ids(self, text: str) -> bytes:
        if self.fast and not _LONG_BLANK.search(text):
            return np.array(self.fast.encode_ordinary(" " + text), np.int32).tobytes()
        return np.array(self.whole.encode(" " + text, add_special_tokens=False).ids, np.int32).tobytes()


class PieceTokens(_Words):
    """A piece model, which puts a space before each text by itself."""

    def __init__(self, model: bytes):
        super().__init__()
        self.model = m = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = {i: m.id_to_piece(i) for i in range(m.get_piece_size()) if not (m.is_control(i) or m.is_unknown(i) or m.is_unused(i))}
        self.bytes_of = {i: bytes([int(p[1:-1], 16)]) if m.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces.items()}
        self.by_word = not any("▁" in p.lstrip("▁") for p in pieces.values())
        self[""] = np.array([m.piece_to_id("▁")], np.int32).tobytes()

    def ids(self, text: str) -> bytes:
        return np.array(self.model.encode(text), np.int32).tobytes()

    def clear(self) -> None:
        space = self[""]
        super().clear()
        self[""] = space


class _Side:
    """One tokenizer's tokens of a slice of texts, as flat Arrow columns."""

    def __init__(self, ids: pa.ListArray, lengths: pa.Array):
        self.id, self.doc = pc.list_flatten(ids), pc.list_parent_indices(ids)
        self.count = pc.list_value_length(ids).to_numpy()
        ends = pc.cumulative_sum(lengths.take(self.id)).to_numpy()
        before = np.concatenate([[0], ends])[np.cumsum(self.count) - self.count]  # bytes of all documents before
        end = pc.subtract(pa.array(ends), pa.array(before).take(self.doc))
        self.doc_end = pc.add(pc.shift_left(self.doc.cast(pa.int64()), 32), end)

    def table(self, name: str) -> pa.Table:
        return pa.table({"doc_end": self.doc_end, name: np.arange(len(self.id), dtype=np.int32)})


def _group_texts(a: _Side, b: _Side, last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
    """``a1,a2|b1;a3|b2,b3`` per document, from the last token of every group on both sides."""
    sizes_a, sizes_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    # A token comes after all tokens of both sides in earlier groups; in a group, A comes before B.
    place_a = np.arange(len(a.id)) + np.repeat(last_b + 1 - sizes_b, sizes_a)
    place_b = np.arange(len(b.id)) + np.repeat(last_a + 1, sizes_b)
    ids = np.empty(len(a.id) + len(b.id), np.int32)
    ids[place_a], ids[place_b] = a.id, b.id
    mark = np.zeros(len(ids), np.int8)  # what follows a token: a comma, or at the end of a side or group
    mark[place_a[last_a]], mark[place_b[last_b]] = 1, 2
    per_doc = a.count + b.count
    mark[np.cumsum(per_doc)[per_doc > 0] - 1] = 3
    parts = pc.binary_join_element_wise(pa.array(ids).cast(pa.string()), pa.array([",", "|", ";", ""]).take(pa.array(mark)), "")
    offsets = pa.array(np.concatenate([[0], np.cumsum(per_doc)]).astype(np.int32))
    return pc.binary_join(pa.ListArray.from_arrays(offsets, parts), "")


class Aligner:
    """Aligns the tokens of texts under a byte-level tokenizer (A) and a piece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self.sides = ByteTokens(definition), PieceTokens(model)
        self.spelling = [pa.array([side.bytes_of.get(i, b"") for i in range(max(side.bytes_of) + 1)], pa.binary()) for side in self.sides]
        self.lengths = [pc.binary_length(s).cast(pa.int64()) for s in self.spelling]

    def tokens(self, texts: list[str | None]) -> list[pa.ListArray]:
        """Ids of both sides; none for a text unless both spell a space and the text."""
        spaced = [" " + t if t else "" for t in texts]
        words = [_WORD_END.split(t) if t else [] for t in texts]
        ids = [[np.frombuffer(side.encode(t, w) if t else b"", np.int32) for t, w in zip(texts, words)] for side in self.sides]
        columns = [_lists(own) for own in ids]
        want, spelt = pa.array(spaced).cast(pa.binary()), np.ones(len(texts), bool)
        for column, spelling in zip(columns, self.spelling):
            parts = pa.ListArray.from_arrays(column.offsets, spelling.take(column.values))
            spelt &= pc.equal(pc.binary_join(parts, b""), want).to_numpy(zero_copy_only=False)
        if spelt.all():
            return columns
        return [_lists([i if ok else i[:0] for i, ok in zip(own, spelt)]) for own in ids]

    def align(self, texts: list[str | None]) -> tuple[_Side, _Side, pa.Table, pa.Array]:
        """Both sides, the links between them (document and ids) in text order, and the text of each document's groups."""
        a, b = map(_Side, self.tokens(texts), self.lengths)
        ends = a.table("a").join(b.table("b"), keys="doc_end", join_type="inner", use_threads=False)
        order = np.argsort(ends["a"].to_numpy(), kind="stable")
        last_a, last_b = (ends[side].to_numpy()[order] for side in ("a", "b"))
        links = pa.table({"doc": a.doc.take(pa.array(last_a)), "a": a.id.take(pa.array(last_a)), "b": b.id.take(pa.array(last_b))})
        return a, b, links, _group_texts(a, b, last_a, last_b)


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))


@lru_cache(maxsize=1)
def aligner_of(definition: str, model: bytes) -> Aligner:
    """The aligner of this Python worker, kept from task to task."""
    return Aligner(definition, model)


def aligned_documents(docs: DataFrame, definition: str, model: bytes) -> DataFrame:
    """Counts, group digest and counted pairs (``a * 2**32 + b``) of every document; ``row`` tells rows apart."""
    context = docs.sparkSession.sparkContext
    shared = context.broadcast((definition, model))

    def make():
        aligner = aligner_of(*shared.value)

        def work(batch: pa.RecordBatch) -> list:
            a, b, links, groups = aligner.align(batch["text"].to_pylist())
            per_doc = np.bincount(links["doc"].to_numpy(), minlength=batch.num_rows)
            pair = pc.add(pc.shift_left(links["a"].cast(pa.int64()), 32), links["b"].cast(pa.int64()))
            counted = pa.table({"doc": links["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate(
                [([], "count_all")]).sort_by("doc")
            cuts = pa.array(np.searchsorted(counted["doc"].to_numpy(), np.arange(batch.num_rows + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(cuts, counted[c].combine_chunks()) for c in ("pair", "count_all")]
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups.to_pylist()]
            return [batch["row"], batch["doc_id"], pa.array(a.count), pa.array(b.count), pa.array(per_doc), digests, *lists]
        return work

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return map_batches(numbered, f"row bigint, doc_id {type_of(docs, 'doc_id')}, n_a bigint, n_b bigint, n_links bigint, "
                                 "groups_sha256 string, pairs array<bigint>, times array<bigint>", make, text="text")


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``(pair, count, best)``: links of each pair in the corpus, and whether its B token has none more frequent."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            found = pa.table({"pair": pc.list_flatten(batch["pairs"]), "times": pc.list_flatten(batch["times"])})
            partial = found.group_by("pair", use_threads=False).aggregate([("times", "sum")])
            return [partial["pair"].combine_chunks(), partial["times_sum"].combine_chunks()]
        return work

    partial = map_batches(aligned.select("pairs", "times"), "pair bigint, times bigint", make)
    counts = written(partial.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(b.alias("b")).agg(F.max("count").alias("highest"))
    return counts.join(highest, b == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))


def _sums(aligned: DataFrame, counts: DataFrame, common: int) -> DataFrame:
    """``(row, n_best, count_sum)`` over the links of each document."""
    total = counts.agg(F.sum("count")).first()[0] or 0
    frequent = counts.where(F.col("count") * common >= total).toPandas().sort_values("pair")  # at most `common` rows
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(frequent[c].to_numpy() for c in ("pair", "count", "best")))

    def make():
        known, count, best = shared.value

        def work(batch: pa.RecordBatch) -> list:
            """One row per document for its frequent pairs, and one for every rare pair."""
            pair, times = (pc.list_flatten(batch[c]).to_numpy() for c in ("pairs", "times"))
            doc = pc.list_parent_indices(batch["pairs"]).to_numpy()
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            summed = np.zeros((2, batch.num_rows), np.int64)
            np.add.at(summed[0], doc[hit], times[hit] * best[at[hit]])
            np.add.at(summed[1], doc[hit], times[hit] * count[at[hit]])
            rare, none = np.flatnonzero(~hit), np.zeros(int((~hit).sum()), np.int64)
            rows = batch["row"].to_numpy()
            is_pair = np.repeat([False, True], [len(rows), len(rare)])
            return [pa.array(np.concatenate([rows, rows[doc[rare]]])), pa.array(np.concatenate([rows * 0, pair[rare]]), mask=~is_pair),
                    *(pa.array(np.concatenate(x)) for x in ((rows * 0, times[rare]), (summed[0], none), (summed[1], none)))]
        return work

    parts = written(map_batches(aligned.select("row", "pairs", "times"),
                                "row bigint, pair bigint, times bigint, n_best bigint, count_sum bigint", make), "pair-parts")
    rare = parts.where("pair is not null").join(counts.where(F.col("count") * common < total), "pair").select(
        "row", (F.col("times") * F.col("best").cast("int")).alias("n_best"), (F.col("times") * F.col("count")).alias("count_sum"))
    return (parts.where("pair is null").select("row", "n_best", "count_sum").unionByName(rare)
            .groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def align_tokenizers(docs: DataFrame, definition: str, model: bytes, common: int = COMMON) -> DataFrame:
    """How the tokens of two tokenizers line up in every text.

    ``docs`` has ``doc_id`` and ``text``. ``definition`` is a byte-level
    tokenizer as JSON text (A), ``model`` a piece model (B). Returns one row
    per row of ``docs``: ``doc_id``, the tokens ``n_a`` and ``n_b``,
    ``n_groups`` (stretches between common ends), ``n_links`` (pairs of tokens
    that end together), ``n_best`` (links whose pair is the most frequent of
    its B token in the corpus, ties included), ``count_sum`` (corpus counts
    summed over the links) and ``groups_sha256``, a digest of the ids of all
    groups. A text that is NULL or empty, or that either tokenizer does not
    spell back byte for byte, has no tokens: zeros and an empty digest. Rows
    that share an id, or have none, are aligned one by one.
    """
    aligned = written(aligned_documents(docs, definition, model), "aligned")
    sums = _sums(aligned, written(pair_counts(aligned), "pairs"), common)
    return aligned.drop("pairs", "times").join(sums, "row").select(
        "doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")
