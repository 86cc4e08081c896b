"""Packing tokenised documents into fixed-length sequences by minimum bin slack.

For each sequence, a subset-sum search over the lengths still available (one
bit per reachable sum) finds the fullest combination, which is then removed.
The search needs only how many pieces there are of each length, a table of at
most ``capacity`` rows. A combination is used as often as its lengths last, so
the plan has a bounded size however many documents there are. Pieces of one
length are numbered in parallel and take their places from the plan.
"""

from __future__ import annotations

import re
import struct
import zlib
from functools import lru_cache
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from portolan.llm.common import map_batches, type_of
from portolan.sources.files import written

CAPACITY = 4096
END_ID = 1
#: Words whose ids a Python worker remembers; about 250 MB.
CACHE_WORDS = 1_000_000

#: Text that Python, but not the tokenizer, takes for white space.
_SEPARATORS = "\x1c\x1d\x1e\x1f"
_BLANKS = re.compile(r"[ \n\t\r]+")
#: Words that show whether a tokenizer lower-cases words and splits them from punctuation.
_PROBES = ("Word", "naïveté", "ÉÈß", "end.", "A,", "x***", "Schön!!", "rock'", "supercalifragilistic.")


def _byte_letters() -> list[str]:
    """The printable letter that byte-level tokenizers write for each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder(dict):
    """Token ids of words, for tokenizers that never join words over white space.

    Each word is encoded when it is first looked up. Plain words, with or
    without punctuation after them, go straight to the tokenizer's merge model
    if that gives the same ids as the whole tokenizer on a few probes. Words
    with an added token, or with another symbol or a mark before the
    punctuation, go to the whole tokenizer, which keeps such runs together.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.merge, self.letters = self.tokenizer.model.tokenize, _byte_letters()
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_added = re.compile("|".join(added) or "(?!)", re.IGNORECASE).search
        self.direct = False
        self.direct = all(self._plain(w) == self._whole(w) for w in _PROBES)

    def _whole(self, word: str) -> bytes:
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def _plain(self, word: str) -> bytes | None:
        stem = word.rstrip(punctuation)
        low = stem.lower()
        if not low[-1:].isalnum() or not (stem.isascii() or is_normalized("NFC", stem)) or self.has_added(word):
            return None
        if len(stem) < len(word):
            return self[stem] + self[word[len(stem):]]
        if not low.isalpha() or "Σ" in stem:
            return None
        if not low.isascii():
            low = "".join(map(self.letters.__getitem__, low.encode()))
        return _packed([t.id for t in self.merge(low)])

    def __missing__(self, word: str) -> bytes:
        found = self[word] = (self._plain(word) if self.direct else None) or self._whole(word)
        return found

    def encode(self, text: str, end: bytes) -> bytes:
        """Little-endian 32-bit ids of a text, then ``end``."""
        odd = any(c in text for c in _SEPARATORS)
        return b"".join([*map(self.__getitem__, _BLANKS.split(text) if odd else text.split()), end])


@lru_cache(maxsize=1)
def encoder_of(definition: str) -> WordEncoder:
    """The encoder of this Python worker, kept from task to task."""
    return WordEncoder(definition)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32)``: each document's ids, cut only where longer than ``capacity``.

    ``tokenizer`` is the definition of the tokenizer, as JSON text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def make():
        encoder, end, size = encoder_of(shared.value), struct.pack("<I", end_id), 4 * capacity

        def work(batch: pa.RecordBatch) -> list:
            rows = []
            if len(encoder) > CACHE_WORDS:
                encoder.clear()
            for at, text in enumerate(batch["text"].fill_null("").to_pylist()):
                ids = encoder.encode(text, end)
                for piece, start in enumerate(range(0, len(ids), size)):
                    part = ids[start:start + size]
                    rows.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            owner, *rest = (list(c) for c in zip(*rows))
            return [batch["doc_id"].take(pa.array(owner)), *rest]
        return work

    schema = f"doc_id {type_of(docs, 'doc_id')}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return map_batches(docs.select("doc_id", "text"), schema, make, text="text")


def fullest(counts: np.ndarray, room: int) -> list[int]:
    """Available lengths, with repeats, whose sum is the largest that ``room`` holds."""
    reach, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length in np.flatnonzero(counts[:room + 1])[::-1].tolist():
        left, times = min(int(counts[length]), room // length), 1
        while left:
            times = min(times, left)
            new = (reach << (length * times)) & mask & ~reach
            if new:
                steps.append((new, length, times))
                reach |= new
            left, times = left - times, times * 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for new, length, times in reversed(steps):
        if new >> total & 1:
            chosen += [length] * times
            total -= length * times
    return chosen


def plan_sequences(counts: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go.

    ``counts[n]`` is the number of pieces of length ``n``. Returns rows
    ``(length, rank, sequence, offset)``: from its number ``rank`` on, the
    pieces of that length lie at ``offset`` in ``sequence``, the next one in
    the next sequence, and so on until the next row of the length.
    """
    counts, used, sequence, rows = counts.copy(), np.zeros_like(counts), 0, []
    for longest in range(capacity, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            chosen = [longest, *fullest(counts, capacity - longest)]
            counts[longest] += 1
            lengths, each = np.unique(chosen, return_counts=True)
            times, offset = int((counts[lengths] // each).min()), 0
            for length in chosen:
                rows.append((length, used[length], sequence, offset))
                used[length] += times
                counts[length] -= times
                offset += length
            sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def number_pieces(pieces: DataFrame, shares: int) -> DataFrame:
    """Add ``rank``: pieces of one length numbered from 0 without gaps.

    A length is dealt into ``shares`` parts by document, each numbered by
    itself from where the one before ends, so no length is one task's work.
    """
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = dealt.groupBy("length", "share").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("share")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("length", "share").orderBy("doc_id", "piece", "start", "ids_crc32"))
    return (dealt.withColumn("within", within).join(sizes.select("length", "share", before.alias("before")), ["length", "share"])
            .select(*pieces.columns, (F.col("before") + F.col("within") - 1).alias("rank")))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset``, its place there. Pieces fill each sequence from 0 without
    gaps. A NULL or empty text is the end id alone.
    """
    pieces = written(token_pieces(docs, tokenizer, capacity, end_id), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most `capacity` rows
        counts[length] = n
    shared = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts, capacity))
    shares = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def make():
        plan = shared.value
        keys = (plan[:, 0] << 48) + plan[:, 1]

        def work(batch: pa.RecordBatch) -> list:
            rank = batch["rank"].to_numpy()
            row = np.searchsorted(keys, (batch["length"].to_numpy() << 48) + rank, side="right") - 1
            sequence = plan[row, 2] + rank - plan[row, 1]
            return [*(batch[c] for c in pieces_columns), pa.array(sequence), pa.array(plan[row, 3])]
        return work

    pieces_columns = pieces.columns
    schema = ", ".join(f"{c} {type_of(pieces, c)}" for c in pieces_columns)
    return map_batches(number_pieces(pieces, shares), f"{schema}, sequence_id bigint, offset bigint", make)
