"""Document quality by Bradley-Terry ranking.

Good and bad labelled documents are paired. The chance that the good one wins
is the logistic function of the difference of two scores, each a weighted sum
of a document's features, so fitting the weights is logistic regression on
feature differences. The cut between good and bad is a quantile of the scores
of the labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.common import as_bytes, map_batches, text_key, type_of
from portolan.sources.files import written

#: Score that the quantile cut is mapped to.
CUT_SCORE = 0.3
#: Labelled documents the weights are fitted on at most, chosen by a hash of their id.
MAX_LABELLED = 200_000
#: Opponents of each good document.
ROUNDS = 2

#: Each byte belongs to one class; the share of each class is a feature.
_CLASSES = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"\t\r", b".", b",",
            b"!?", b"'\"", b"-_", b"|", b"#*", b"$%&", b"/\\:;", b"()[]{}<>", b"@+=^~`", bytes(range(128, 256))]
_CLASS_OF = np.full(256, len(_CLASSES), np.uint8)
for _number, _members in enumerate(_CLASSES):
    _CLASS_OF[list(_members)] = _number
N_FEATURES = len(_CLASSES) + 9


def features_of(text: bytes) -> np.ndarray:
    """Shares of byte classes and of repeated, upper-case and odd words; all zero for an empty text."""
    words, out = text.split(), np.zeros(N_FEATURES)
    if not words:
        return out
    shares = np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=len(_CLASSES) + 1) / len(text)
    n, lines = len(words), text.split(b"\n")
    out[:len(shares)] = shares
    out[len(shares):] = [
        len(set(words)) / n ** 0.9, sum(map(eq, words, words[1:])) / n, min(len(text) / n, 40) / 10, log(n) / 10,
        sum(map(bytes.isupper, words)) / n, sum(not w.rstrip(b".,").isalnum() and w.isascii() for w in words) / n,
        len(set(lines)) / len(lines), min(n / len(lines), 200) / 100]
    return out


def text_features(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_hash, features)`` for every whole text."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            return [batch["doc_id"], batch["text_hash"], [features_of(t) for t in as_bytes(batch["text"])]]
        return work

    schema = f"doc_id {type_of(docs, 'doc_id')}, text_hash bigint, features array<double>"
    return map_batches(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text"), schema, make, text="text")


@dataclass
class Ranking:
    """Fitted weights and the score that separates good from bad documents."""

    weights: list[float]
    cut: float

    def strength(self) -> Column:
        """The Bradley-Terry score of a row with ``features``."""
        return sum((F.get("features", F.lit(i)) * F.lit(w) for i, w in enumerate(self.weights)), F.lit(0.0))

    def score(self) -> Column:
        """Strength on a scale from 0 to 1 where the cut lies at ``CUT_SCORE``."""
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(self.cut + log((1 - CUT_SCORE) / CUT_SCORE)) - self.strength()))


def preference_pairs(labelled: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Feature differences ``good - bad`` (label 1), every other one turned round (label 0).

    Both kinds are dealt at random into as many buckets as there are bad
    documents, anew in each round, and meet there: about ``rounds`` opponents
    for each good document, without comparing all with all.
    """
    buckets = max(1, labelled.where("quality = 0").count())
    dealt = labelled.select("features", "quality", "doc_id", F.explode(F.sequence(F.lit(1), F.lit(rounds))).alias("round"))
    dealt = dealt.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "round"), F.lit(buckets)))
    good = dealt.where("quality = 1").select("round", "bucket", "doc_id", F.col("features").alias("a"))
    bad = dealt.where("quality = 0").select("round", "bucket", F.col("features").alias("b"))
    side = F.pmod(F.xxhash64("doc_id", "bucket"), F.lit(2)).cast("double")
    return good.join(bad, ["round", "bucket"]).select(side.alias("label"), array_to_vector(
        F.zip_with("a", "b", lambda x, y: (x - y) * (2 * side - 1))).alias("features"))


def fit_ranking(features: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Ranking:
    """Fit the ranking on the documents of ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels that are NULL or not 0 or 1 are ignored. Without documents of both
    kinds nothing can be ranked: all weights are 0, and every document passes.
    """
    known = written(features.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id"), "labelled")
    counts = dict(known.groupBy("quality").count().collect())
    if len(counts) < 2:
        return Ranking([0.0] * N_FEATURES, -1.0)
    share = min(1.0, max_labelled / sum(counts.values()))
    pairs = written(preference_pairs(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)), "pairs")
    if pairs.select("label").distinct().count() < 2:
        return Ranking([0.0] * N_FEATURES, -1.0)
    model = LogisticRegression(fitIntercept=False, regParam=1e-4, maxIter=60).fit(pairs)
    ranking = Ranking([float(w) for w in model.coefficients], 0.0)
    ranking.cut = quantile_cut(known.select("quality", ranking.strength().alias("strength")), counts)
    return ranking


def quantile_cut(scored: DataFrame, counts: dict[int, int]) -> float:
    """The score quantile that puts the fewest labelled documents on the wrong side."""
    levels = [i / 1000 for i in range(1001)]
    found = dict(scored.groupBy("quality").agg(F.percentile_approx("strength", levels, 10_000)).collect())
    bad, good = np.array(found[0]), np.array(found[1])
    tried = np.unique(np.concatenate((bad, good)))
    middle = np.concatenate((tried[:1] - 1, (tried[1:] + tried[:-1]) / 2, tried[-1:] + 1))
    wrong = (counts[1] * np.searchsorted(good, middle) + counts[0] * (len(bad) - np.searchsorted(bad, middle)))
    return float(np.median(middle[wrong == wrong.min()]))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a fifth, by the CRC-32 of its id as text. One without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, text_hash)``: learn from the labels that are not held out, score every whole text.

    ``score`` runs from 0 to 1, higher for better texts; ``predicted`` is 1
    from ``CUT_SCORE`` on. Empty and NULL texts have all features 0 and are
    scored like any other.
    """
    features = written(text_features(docs), "features")
    ranking = fit_ranking(features, labels.where(~held_out()))
    score = ranking.score()
    return features.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                           (score >= CUT_SCORE).cast("int").alias("predicted"), "text_hash")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents predicted to be good; all columns stay.

    Each text is judged by itself, also those that share an id or have none.
    """
    good = quality_scores(docs, labels).where("predicted = 1").select(F.struct("doc_id", "text_hash").alias("_doc"))
    return docs.join(good, text_key(docs) == good["_doc"], "left_semi").select(*docs.columns)
