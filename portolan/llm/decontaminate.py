"""Benchmark decontamination with a suffix automaton of the test items.

The words of all test items form one generalised suffix automaton. Document
words stream through it; at each word the automaton gives the longest run,
ending there, that also occurs in some item. A run of ``window`` words, or a
whole item that is shorter than that, marks its words as leaked.

The items are cut into blocks of bounded size, one automaton each, so what is
sent to the executors does not grow with the number of items. With more than
one block, documents stream once per block and their spans are merged.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from portolan.llm.common import as_bytes, map_batches, texts_with, type_of, with_text

WINDOW_WORDS = 10
#: Most words in one automaton; about 100 MB in a worker.
BLOCK_WORDS = 100_000

#: A word is a run of ASCII letters, digits and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
              for c in range(256))

_SPANS = "array<struct<first:int,last:int>>"


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words of a UTF-8 text."""
    return text.translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of ``(item_id, words)`` pairs."""

    def __init__(self, items: Iterable[tuple[object, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.vocabulary: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = window
        ends = []
        for item_id, words in items:
            if not words:
                continue
            codes = [self.vocabulary.setdefault(w, len(self.vocabulary)) for w in words]
            self.shortest = min(self.shortest, len(codes))
            last = 0
            for code in codes:
                last = self._extend(last, code)
            ends.append((item_id, codes))
        self._owners(ends)

    def _add(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.next.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, code: int, target: int) -> int:
        """The state for exactly the strings of ``state`` followed by ``code``."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add(dict(self.next[target]), self.link[target], self.length[state] + 1)
        self.link[target] = clone
        while state >= 0 and self.next[state].get(code) == target:
            self.next[state][code] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, code: int) -> int:
        if code in self.next[last]:
            return self._split(last, code, self.next[last][code])
        new = self._add({}, 0, self.length[last] + 1)
        state = last
        while state >= 0 and code not in self.next[state]:
            self.next[state][code] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._split(state, code, self.next[state][code])
        return new

    def _owners(self, items: list[tuple[object, list[int]]]) -> None:
        """Which items hold the window, or the short whole item, that ends in a state."""
        self.windows: dict[int, set] = {}
        self.whole: dict[int, list[tuple[int, object]]] = {}
        for item_id, codes in items:
            state = 0
            for n, code in enumerate(codes, 1):
                state = self.next[state][code]
                if n >= self.window:
                    self.windows.setdefault(self._top(state), set()).add(item_id)
            if len(codes) < self.window:
                while self.length[self.link[state]] >= len(codes):
                    state = self.link[state]
                self.whole.setdefault(state, []).append((len(codes), item_id))

    def _top(self, state: int) -> int:
        """The state whose strings include the last ``window`` words."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def encode(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.vocabulary.get, words, repeat(-1)), np.int64, len(words))

    def stream(self, codes: Iterable[int]) -> Iterator[tuple[int, int, set]]:
        """``(end, matched words, items)`` at each word where a window or a short item ends."""
        state = matched = 0
        for at, code in enumerate(codes):
            while state and code not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(code, 0)
            matched = matched + 1 if state else 0
            found, longest = set(), 0
            if matched >= self.window:
                found |= self.windows[self._top(state)]
                longest = self.window
            up = state
            while self.whole and up > 0:
                for size, item_id in self.whole.get(up, ()):
                    if size <= matched:
                        found.add(item_id)
                        longest = max(longest, size)
                up = self.link[up]
            if longest:
                yield at, longest, found

    def matches(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Merged ``(first, last)`` word positions that leak, and the items they come from."""
        codes = self.encode(words)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], codes >= 0, [0]))))
        spans: list[tuple[int, int]] = []
        items: set = set()
        for start, end in edges.reshape(-1, 2):
            if end - start < self.shortest:
                continue
            for at, size, found in self.stream(codes[start:end].tolist()):
                first, last = int(start) + at - size + 1, int(start) + at
                while spans and first <= spans[-1][1] + 1:
                    first = min(first, spans.pop()[0])
                spans.append((first, last))
                items |= found
        return spans, items


def item_blocks(items: DataFrame, window: int, block_words: int) -> Iterator[ItemAutomaton]:
    """One automaton per block of items; the driver holds one block at a time."""
    block, size = [], 0
    for row in items.select("item_id", "text").toLocalIterator():
        words = words_of((row["text"] or "").encode())
        if block and size + len(words) > block_words:
            yield ItemAutomaton(block, window)
            block, size = [], 0
        block.append((row["item_id"], words))
        size += len(words)
    yield ItemAutomaton(block, window)


def find_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """Words of ``docs`` that repeat ``window`` consecutive words of a test item.

    Returns ``(doc_id, n_words, spans, items, text_hash)`` for every document: ``spans``
    are the leaked stretches as zero-based word positions, both ends included,
    and ``items`` the ids of the items they come from. An item shorter than
    ``window`` counts as one window; an item or a document without words, or
    with NULL text, matches nothing. An item without an id marks words but is
    not listed. Repeated item ids count as one item. Documents that share an id,
    or have none, keep a row each.
    """
    sc, found, blocks = docs.sparkSession.sparkContext, None, 0
    schema = (f"doc_id {type_of(docs, 'doc_id')}, n_words bigint, spans {_SPANS}, "
              f"items array<{type_of(items, 'item_id')}>, text_hash bigint")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    for automaton in item_blocks(items, window, block_words):
        part = map_batches(texts, schema, _matcher(sc.broadcast(automaton)), text="text")
        found = part if found is None else found.unionByName(part)
        blocks += 1
    if blocks == 1:
        return found
    copies = (F.count(F.lit(1)) / blocks).cast("int")  # rows repeated whole
    return (found.groupBy("doc_id", "text_hash").agg(
        F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"), copies.alias("copies"))
        .withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies"))))
        .select("doc_id", "n_words", _merged("spans").alias("spans"), "items", "text_hash"))


def _merged(name: str) -> F.Column:
    """Overlapping and touching spans joined."""
    def add(done, span):
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["last"] + 1 >= span["first"])
        wider = F.struct(last["first"].alias("first"), F.greatest(last["last"], span["last"]).alias("last"))
        return F.when(joins, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(wider))
                      ).otherwise(F.concat(done, F.array(span)))
    return F.aggregate(F.array_sort(name), F.lit([]).cast(_SPANS), add)


def _matcher(shared):
    def make():
        automaton = shared.value

        def match(batch: pa.RecordBatch) -> list:
            counts, spans, items = [], [], []
            for text in as_bytes(batch.column("text")):
                words = words_of(text)
                where, which = automaton.matches(words)
                counts.append(len(words))
                spans.append([{"first": a, "last": b} for a, b in where])
                items.append([x for x in which if x is not None])
            return [batch.column("doc_id"), counts, spans, items, batch.column("text_hash")]
        return match
    return make


def leak_report(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """One row per document: how many of its words leak, and a digest of the items they come from."""
    hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["last"] - s["first"] + 1)
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return find_leaks(docs, items, window).select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(ids, 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def remove_leaks(docs: DataFrame, items: DataFrame, window: int = WINDOW_WORDS,
                 block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with every leaked stretch of words cut out of ``text``; all columns stay.

    Text outside those stretches is unchanged. Texts that share an id, or have
    none, are told apart.
    """
    leaks = find_leaks(docs, items, window, block_words).where(F.size("spans") > 0).select(
        F.struct("doc_id", "text_hash").alias("doc_id"), "spans").dropDuplicates(["doc_id"])
    text = F.col("row.text")
    return with_text(texts_with(docs, leaks), docs, F.when(F.col("spans").isNull(), text).otherwise(_cut(text, F.col("spans"))))


@F.pandas_udf(StringType())
def _cut(text, spans):
    out = []
    for t, where in zip(text, spans):
        if where is None or t is None:
            out.append(t)
            continue
        data, kept, done = t.encode(), [], 0
        at = [m.span() for m in _WORD.finditer(data)]
        for s in where:
            kept.append(data[done:at[s["first"]][0]])
            done = at[s["last"]][1]
        out.append(b"".join([*kept, data[done:]]).decode())
    return pd.Series(out, dtype=object)
