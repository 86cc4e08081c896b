"""Deletion of repeated line runs by winnowing over line hashes.

The shortest runs of lines with at least ``min_words`` words are windows. Of
each window the line with the smallest hash is selected, so any run of that
many words found in two places is guaranteed to have a selected line in both.
Positions are joined on the hashes of selected lines. Where a line was selected
in two places or more, the match is extended both ways, by windows that end and
windows that begin at each line around it; a hash of a whole window confirms it.

A window is compared with its first occurrence only, never with all others.
Blank lines hold no words and neither make nor break a match.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.common import map_batches, text_key, texts_with, type_of, with_text
from portolan.sources.files import written

MIN_WORDS = 50

_WINDOWS = "array<struct<check:bigint,first:int,last:int>>"


def selected_lines(text: str, min_words: int = MIN_WORDS) -> dict[int, tuple[int, list[tuple[int, int, int]]]]:
    """The lines selected in ``text``, by number from 0: their hash and ``(check, first, last)`` of the windows that select them."""
    lines = [line.strip() for line in text.split("\n")]
    numbers = [at for at, line in enumerate(lines) if line]
    total = np.cumsum([0, *(len(lines[at].split()) for at in numbers)])
    if total[-1] < min_words:
        return {}
    hashes = np.array([xxhash.xxh3_64_intdigest(lines[at]) for at in numbers], np.uint64).view(np.int64)
    each = np.arange(len(numbers))
    ahead = np.searchsorted(total, total[:-1] + min_words) - 1
    back = np.searchsorted(total, total[1:] - min_words, side="right") - 1
    pairs = np.concatenate((np.stack((each, ahead), 1)[ahead < len(each)], np.stack((back, each), 1)[back >= 0]))
    out: dict = {}
    for first, last in np.unique(pairs, axis=0).tolist():
        part = hashes[first:last + 1]
        least = first + int(part.argmin())
        check = xxhash.xxh3_64_intdigest(part.tobytes()) - (1 << 63)
        out.setdefault(numbers[least], (int(hashes[least]), []))[1].append((check, numbers[first], numbers[last]))
    return out


def line_minima(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, fingerprint, windows)`` for every selected line of every document."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            owner, prints, windows = [], [], []
            for at, text in enumerate(batch["text"].fill_null("").to_pylist()):
                for fingerprint, around in selected_lines(text, min_words).values():
                    owner.append(at)
                    prints.append(fingerprint)
                    windows.append([dict(zip(("check", "first", "last"), w)) for w in around])
            return [batch["doc_id"].take(pa.array(owner, pa.int64())), prints, windows]
        return work

    schema = f"doc_id {type_of(docs, 'doc_id')}, fingerprint bigint, windows {_WINDOWS}"
    return map_batches(docs.select("doc_id", "text"), schema, make, text="text")


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, ranges)``: line ranges that repeat an earlier place, by document id and line number.

    A range that overlaps its own first occurrence is no repeat.
    """
    minima = written(line_minima(docs, min_words), "line-minima")
    shared = minima.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    windows = written(minima.join(shared, "fingerprint", "left_semi").select("doc_id", "fingerprint", F.inline("windows")), "line-windows")
    earliest = (windows.groupBy("fingerprint", "check")
                .agg(F.min(F.struct("doc_id", "first", "last")).alias("origin"), F.count(F.lit(1)).alias("places"))
                .where("places > 1").drop("places"))
    overlaps = F.col("doc_id").eqNullSafe(F.col("origin.doc_id")) & (F.col("first") <= F.col("origin.last"))
    later = windows.join(earliest, ["fingerprint", "check"]).where(~overlaps)
    return later.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("ranges"))


def remove_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without later repeats of line runs of at least ``min_words`` words.

    Lines are equal if they are after trimming; blank lines do not count, and
    go with the run around them. The first place, by document id and line
    number, keeps its lines. All columns stay, and an array ``removed_lines``
    names the deleted lines, numbered from 0; it is left out where ``docs`` has
    a column of that name. NULL and empty texts stay as they are. Texts that
    share an id, or have none, are told apart; rows repeated whole are treated
    alike.
    """
    ranges = repeated_lines(docs.select(text_key(docs).alias("doc_id"), "text"), min_words)
    numbers = F.array_sort(F.array_distinct(F.flatten(F.transform("ranges", lambda r: F.sequence(r["first"], r["last"])))))
    joined = texts_with(docs, ranges.select("doc_id", numbers.alias("gone")))
    split = F.split("row.text", "\n", -1)
    # The array of one array gives the split text a name, so that it is split once and not for every line.
    kept = F.transform(F.array(split), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "gone"), lambda at: F.get(lines, at)), "\n"))[0]
    report = [] if "removed_lines" in docs.columns else [F.coalesce("gone", F.array().cast("array<int>")).alias("removed_lines")]
    return with_text(joined, docs, F.when(F.size("gone") > 0, kept).otherwise(F.col("row.text")), *report)


def line_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Per document: its lines, the deleted ones and a digest of the text that is left."""
    return remove_repeated_lines(docs.select("doc_id", "text", F.size(F.split("text", "\n", -1)).alias("n_lines")), min_words).select(
        "doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), "removed_lines",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
