"""Text likelihood under a hidden Markov language model.

Every token is emitted by a latent state. Frequent words are symbols of their
own; all others share symbols by word ending, and a count table says how the
probability of such a symbol splits over its words. That split does not depend
on the state, so a text's log likelihood is the log likelihood of its symbols
plus one term for each rare word. The first comes from an exact, scaled forward
recursion. The second comes from a join with the counts, which may be of any
size.

Training starts from clusters of all training documents, one for each state.
Then comes Baum-Welch: tasks compute expected counts over their documents,
Spark adds them up by symbol, and only the sums reach the driver.
"""

from __future__ import annotations

import logging
import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portolan.llm.common import as_bytes, map_batches, type_of
from portolan.sources.files import written

log = logging.getLogger(__name__)

STATES = 6
#: Words with a symbol of their own, and symbols shared by the other words.
SYMBOL_WORDS = 16_000
SHARED_SYMBOLS = 1024
#: Words whose counts travel with the tasks; rarer ones are joined.
LISTED_WORDS = 200_000
#: Training ends when a pass finds that the one before gained less than this per token (log10), or after so many passes.
SETTLED, PASSES = 0.05, 10
#: Groups of symbols whose shares describe a document, and small clusters for each state, when documents are sorted into first states.
PROFILE, CLUSTERS_PER_STATE = 64, 5

#: The end of a text; no word is empty.
END = b""
_BLOCK = 64
_CODES = "<u2"


def tokens_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, ASCII letters lower-cased, and the end."""
    return [*text.lower().split(), END]


def shared_symbol(word: bytes) -> int:
    """Symbol of a word without one of its own, by its last three bytes."""
    return zlib.crc32(word[-3:]) % SHARED_SYMBOLS


@dataclass
class Hmm:
    """Distributions of the state before the first token, of moves and of emissions (symbols x states)."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray


class Blocks:
    """Symbol sequences cut into blocks that are worked on side by side.

    Blocks are sorted by length and sequences by number of blocks, so that
    those still running are always the first ones.
    """

    def __init__(self, sequences: list[np.ndarray]):
        lengths = np.array([len(s) for s in sequences])
        counts = -(-lengths // _BLOCK)
        self.by_size = np.argsort(-counts, kind="stable")
        owner = np.repeat(np.arange(len(sequences)), counts)
        number = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        size = np.minimum(lengths[owner] - number * _BLOCK, _BLOCK)
        order = np.argsort(-size, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.size = size[order]
        codes = np.zeros((len(owner), _BLOCK), np.int64)
        codes[np.arange(_BLOCK) < size[:, None]] = np.concatenate(sequences)
        #: One row for each place in a block; as in all arrays below, the blocks lie along the last axis.
        self.codes = codes[order].T.copy()
        self.live = [int(np.searchsorted(-self.size, -t)) for t in range(_BLOCK)]
        first = (np.cumsum(counts) - counts)[self.by_size]
        #: For each step, the block that each sequence still running is in.
        self.steps = [place[first[counts[self.by_size] > k] + k] for k in range(int(counts.max()))]

    def likelihood(self, model: Hmm, keep: bool = False):
        """Natural log likelihood of each sequence; with ``keep``, also the block products and the states entering each block."""
        n, s = self.codes.shape[1], len(model.start)
        emit, move = model.emit.T.copy(), model.move.T.copy()
        product, scale = np.repeat(np.eye(s)[:, :, None], n, axis=2), np.zeros(n)  # state after, state before, block
        for t, k in enumerate(self.live):
            part = (move @ product[:, :, :k].reshape(s, -1)).reshape(s, s, k)
            np.multiply(part, emit[:, None, self.codes[t, :k]], out=product[:, :, :k])
            if t % 8 == 7 or t == _BLOCK - 1:
                top = product.max(axis=(0, 1))
                product /= top
                scale += np.log(top)
        state = np.repeat(model.start[:, None], len(self.by_size), axis=1)
        total, entering = np.zeros(len(self.by_size)), np.empty((s, n))
        for at in self.steps:
            k = len(at)
            entering[:, at] = state[:, :k]
            state[:, :k] = np.einsum("ik,jik->jk", state[:, :k], product[:, :, at])
            top = state[:, :k].sum(axis=0)
            state[:, :k] /= top
            total[:k] += np.log(top) + scale[at]
        out = np.empty_like(total)
        out[self.by_size] = total
        return (out, product, entering) if keep else out

    def expected_counts(self, model: Hmm) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Expected first states, moves and emissions given the sequences, and their natural log likelihood."""
        found, product, entering = self.likelihood(model, keep=True)
        n, s = self.codes.shape[1], len(model.start)
        emit, move = model.emit.T.copy(), model.move.T.copy()
        back, after = np.ones((s, n)), np.ones((s, len(self.by_size)))
        for at in reversed(self.steps):
            back[:, at] = after[:, :len(at)]
            before = np.einsum("jik,jk->ik", product[:, :, at], after[:, :len(at)])
            after[:, :len(at)] = before / before.sum(axis=0)
        first = after * model.start[:, None]
        # Any scale will do from one place to the next, as long as nothing gets too small; ``sums`` keeps that of ``ahead``.
        ahead, sums = np.zeros((_BLOCK + 1, s, n)), np.ones((_BLOCK, n))
        ahead[0] = entering
        for t, k in enumerate(self.live):
            step = np.multiply(move @ ahead[t, :, :k], emit[:, self.codes[t, :k]], out=ahead[t + 1, :, :k])
            if t % 4 == 3:
                sums[t, :k] = step.sum(axis=0)
                step /= sums[t, :k]
        moves = np.zeros((s, s))
        for t in range(_BLOCK - 1, -1, -1):
            k = self.live[t]
            share = ahead[t + 1, :, :k]
            share *= back[:, :k]
            total = share.sum(axis=0)
            share /= total
            seen = emit[:, self.codes[t, :k]] * back[:, :k]
            moves += model.move * ((ahead[t, :, :k] / (total * sums[t, :k])) @ seen.T)
            back[:, :k] = model.move @ seen
            if t % 4 == 0:
                back[:, :k] /= back[:, :k].sum(axis=0)
        # The shares of all places have taken the place of ``ahead``; beyond the end of a block they are 0.
        places = self.codes.ravel()
        emissions = np.stack([np.bincount(places, ahead[1:, j].ravel(), len(model.emit)) for j in range(s)], axis=1)
        return (first / first.sum(axis=0)).sum(axis=1), moves, emissions, float(found.sum())


def estimate(first: np.ndarray, moves: np.ndarray, emissions: np.ndarray, overall: np.ndarray) -> Hmm:
    """Model from expected counts; emissions lean on the ``overall`` symbol distribution where a state has seen little."""
    prior = 1000.0
    emit = (emissions + prior * overall[:, None]) / (emissions.sum(axis=0) + prior)
    return Hmm((first + 1) / (first + 1).sum(), (moves + 1) / (moves + 1).sum(axis=1)[:, None], emit)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over the tokens of all texts; words as bytes, the end included."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            counts: Counter = Counter()
            for text in as_bytes(batch["text"]):
                counts.update(tokens_of(text))
            return [list(counts), list(counts.values())]
        return work

    return map_batches(docs.select("text"), "word binary, n bigint", make, text="text").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int):
    """At most ``most`` words in order of frequency.

    A quantile of the counts leaves out rarer words first, so that tasks do
    not each send their own ``most`` words to the driver.
    """
    words = counts.count()
    least = 0
    if words > most:
        least = counts.agg(F.percentile_approx("n", 1 - most / words, 100_000)).first()[0]
    return counts.where(F.col("n") > least).orderBy(F.desc("n"), "word").limit(most).toPandas()


class Vocabulary:
    """Counts and symbols of the most frequent words, in order of their frequency."""

    def __init__(self, words: list[bytes], counts: list[int], symbol_words: int = SYMBOL_WORDS):
        self.place = {w: i for i, w in enumerate(words)}
        self.counts = np.array([*counts, 0], np.int64)
        shared = [self.own(symbol_words) + shared_symbol(w) for w in words[symbol_words:]]
        self.symbols = np.array([*range(self.own(symbol_words)), *shared, 0], np.int64)
        self.n_own = self.own(symbol_words)

    def own(self, symbol_words: int) -> int:
        return min(symbol_words, len(self.place))


def encode(docs: DataFrame, vocabulary, shared_totals, n_tokens: int, n_words: int) -> DataFrame:
    """Symbols and listed-word terms of every document, and its unlisted words.

    ``shared_totals`` are the tokens and different words of each shared
    symbol. Returns ``(doc_id, codes, n_tokens, n_known, base, split, rest)``:
    ``base`` and ``split`` add up the terms of the listed words for the
    unigram model and for the words of shared symbols; ``rest`` are the others.
    """
    def make():
        known, (tokens, kinds) = vocabulary.value, shared_totals.value
        below = np.log10(tokens + kinds + 1)
        base_term = np.log10(known.counts + 1) - np.log10(n_tokens + n_words + 1)
        shared = known.symbols >= known.n_own
        split_term = np.where(shared, np.log10(known.counts + 1) - below[np.where(shared, known.symbols - known.n_own, 0)], 0)
        base_term[-1] = split_term[-1] = 0

        def work(batch: pa.RecordBatch) -> list:
            columns: list[list] = [[] for _ in range(6)]
            for text in as_bytes(batch["text"]):
                words = tokens_of(text)
                place = np.fromiter(map(known.place.get, words, repeat(-1)), np.int64, len(words))
                codes, rest = known.symbols[place], np.flatnonzero(place < 0).tolist()
                others = [words[i] for i in rest]
                codes[rest] = [known.n_own + shared_symbol(w) for w in others]
                row = (codes.astype(_CODES).tobytes(), len(words), len(words) - len(rest), base_term[place].sum(),
                       split_term[place].sum(), others)
                for column, value in zip(columns, row):
                    column.append(value)
            return [batch["doc_id"], *columns]
        return work

    schema = (f"doc_id {type_of(docs, 'doc_id')}, codes binary, n_tokens bigint, n_known bigint, base double, split double, "
              "rest array<binary>")
    return map_batches(docs.select("doc_id", "text"), schema, make, text="text")


def _sequences(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(b, _CODES).astype(np.int64) for b in column.to_pylist()]


def _summed(encoded: DataFrame, width: int, rows_of) -> pd.DataFrame:
    """Rows of ``width`` numbers per symbol, which ``rows_of`` makes from the sequences of a batch, added up by symbol."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            symbols, rows = rows_of(_sequences(batch["codes"]))
            return [symbols, *rows.T.copy()]
        return work

    names = [f"s{j}" for j in range(width)]
    sums = map_batches(encoded.select("codes"), "symbol bigint, " + ", ".join(f"{n} double" for n in names), make, text="codes")
    return sums.groupBy("symbol").agg(*[F.sum(n).alias(n) for n in names]).toPandas().set_index("symbol")


def profile(codes: np.ndarray) -> np.ndarray:
    """Square roots of the shares that the groups of symbols have in a document."""
    return np.sqrt(np.bincount(codes % PROFILE, minlength=PROFILE) / len(codes))


def merged_clusters(counts: np.ndarray, groups: int, tries: int = 30) -> np.ndarray:
    """Symbol counts of ``groups`` groups of clusters (columns), merged so that little likelihood is lost.

    The best of several k-means runs over the clusters counts, with the
    relative entropy as distance and every word weighing the same.
    """
    sizes = counts.sum(axis=0)
    counts, sizes = counts[:, sizes > 0], sizes[sizes > 0]
    draw, best, found = np.random.default_rng(7), -np.inf, np.zeros((len(counts), groups))
    for _ in range(tries if len(sizes) else 0):
        own = draw.integers(0, groups, len(sizes))
        for _ in range(15):
            merged = counts @ np.eye(groups)[own]
            chance = np.log((merged + 0.1) / (merged + 0.1).sum(axis=0))
            fit = counts.T @ chance
            if np.array_equal(own, own := fit.argmax(axis=1)):
                break
        if (gain := fit.max(axis=1).sum()) > best:
            best, found = gain, counts @ np.eye(groups)[own]
    return found


def starting_model(encoded: DataFrame, overall: np.ndarray, states: int = STATES) -> Hmm:
    """Starting values from all documents: each state emits the words of one group of similar documents."""
    make = lambda: lambda batch: [[profile(codes) for codes in _sequences(batch["codes"])]]
    profiles = written(map_batches(encoded.select("codes"), "profile array<float>", make, text="codes"), "profiles")
    emissions = np.zeros((len(overall), states))
    if not profiles.isEmpty():
        points = profiles.select(array_to_vector(F.col("profile").cast("array<double>")).alias("features"))
        # The row solver also takes fewer different documents than clusters.
        centres = np.array(KMeans(k=CLUSTERS_PER_STATE * states, seed=7, maxIter=10, solver="row").fit(points).clusterCenters())

        def counted(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
            own = np.zeros((len(overall), len(centres)))
            for codes in sequences:
                own[:, np.square(centres - profile(codes)).sum(axis=1).argmin()] += np.bincount(codes, minlength=len(own))
            seen = np.flatnonzero(own.any(axis=1))
            return seen, own[seen]

        sums = _summed(encoded, len(centres), counted)
        emissions[sums.index] = merged_clusters(sums.to_numpy(), states)
    move = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(move, 0.9)
    return estimate(np.zeros(states), move * 1e6, emissions, overall)


def baum_welch_pass(encoded: DataFrame, model: Hmm, overall: np.ndarray) -> tuple[Hmm, float]:
    """The next model, and the natural log likelihood of all documents under ``model``.

    Sums that belong to no symbol travel under negative ones: the moves, the
    first states and the likelihood.
    """
    states, shared = len(model.start), encoded.sparkSession.sparkContext.broadcast(model)

    def expected(sequences: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        first, moves, emissions, found = Blocks(sequences).expected_counts(shared.value)
        seen = np.flatnonzero(emissions.any(axis=1))
        return np.concatenate((seen, -1 - np.arange(states + 2))), np.concatenate((emissions[seen], moves, first[None], np.full((1, states), found)))

    sums = _summed(encoded, states, expected)
    if sums.empty:
        return model, 0.0
    emissions = np.zeros(model.emit.shape)
    seen = sums.index[sums.index >= 0]
    emissions[seen] = sums.loc[seen]
    moves = sums.loc[[-1 - j for j in range(states)]].to_numpy()
    return estimate(sums.loc[-1 - states].to_numpy(), moves, emissions, overall), float(sums.loc[-2 - states].iloc[0])


def train(encoded: DataFrame, overall: np.ndarray, n_tokens: int, passes: int = PASSES, settled: float = SETTLED) -> Hmm:
    """Baum-Welch over all documents of ``encoded`` until their likelihood settles."""
    model, before = starting_model(encoded, overall), -np.inf
    for number in range(1, passes + 1):
        model, found = baum_welch_pass(encoded, model, overall)
        per_token = found / np.log(10) / max(n_tokens, 1)
        log.info("pass %d: %.4f per token (log10)", number, per_token)
        if per_token - before < settled:
            break
        before = per_token
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a seventh, by the CRC-32 of its id as text. One without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 7 == 2, F.lit(False))


def text_likelihood(docs: DataFrame, passes: int = PASSES) -> DataFrame:
    """Log10 probability of every whole text, learnt from the documents that are not held out.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score)``. ``base_score`` is the unigram model with one added to each
    count, ``score`` the hidden Markov model. A NULL or empty text is the end
    token alone. Rows that share an id, or have none, are scored one by one.
    """
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    counts = written(word_counts(docs.where(~held_out())), "word-counts")
    listed = frequent_words(counts, LISTED_WORDS)
    known = Vocabulary([bytes(w) for w in listed["word"]], listed["n"].tolist())
    own = spark.createDataFrame([(w,) for w in list(known.place)[:known.n_own]], "word binary")
    symbol = F.crc32(F.substring("word", -3, 3)) % SHARED_SYMBOLS
    groups = counts.join(F.broadcast(own), "word", "left_anti").groupBy(symbol.alias("symbol")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).collect()
    tokens, kinds = np.zeros(SHARED_SYMBOLS, np.int64), np.zeros(SHARED_SYMBOLS, np.int64)
    for row in groups:
        tokens[row["symbol"]], kinds[row["symbol"]] = row["n"], row["words"]
    n_tokens = int(known.counts[:known.n_own].sum() + tokens.sum())
    n_words = known.n_own + int(kinds.sum())

    encoded = written(encode(docs, share(known), share((tokens, kinds)), n_tokens, n_words)
                      .withColumn("row", F.monotonically_increasing_id()), "encoded")
    overall = np.concatenate((known.counts[:known.n_own], tokens)) + 1.0
    overall /= overall.sum()
    model = train(encoded.where(~held_out()), overall, n_tokens, passes)
    return _scores(encoded, counts, share(model), share((tokens, kinds)), n_tokens, n_words)


def _scores(encoded: DataFrame, counts: DataFrame, model, shared_totals, n_tokens: int, n_words: int) -> DataFrame:
    def make():
        def work(batch: pa.RecordBatch) -> list:
            found = Blocks(_sequences(batch["codes"])).likelihood(model.value) / np.log(10)
            return [*(batch[c] for c in plain), pa.array(found)]
        return work

    plain = ["row", "doc_id", "n_tokens", "n_known", "base", "split"]
    kind = type_of(encoded, "doc_id")
    symbols = map_batches(encoded.select(*plain, "codes"), f"row bigint, doc_id {kind}, n_tokens bigint, n_known bigint, base double, "
                          "split double, path double", make, text="codes")
    tokens, kinds = shared_totals.value
    below = F.element_at(F.lit([float(x) for x in np.log10(tokens + kinds + 1)]),
                         (F.crc32(F.substring("word", -3, 3)) % SHARED_SYMBOLS + 1).cast("int"))
    rare = encoded.select("row", F.explode("rest").alias("word")).join(counts, "word", "left")
    times = F.log10(F.coalesce("n", F.lit(0)) + 1)
    rest = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(times - float(np.log10(n_tokens + n_words + 1))).alias("rare_base"),
        F.sum(times - below).alias("rare_split"))
    none = F.lit(0)
    return symbols.join(rest, "row", "left").select(
        "doc_id", held_out().alias("held_out"), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(n_tokens).cast("bigint").alias("train_tokens"), (F.col("base") + F.coalesce("rare_base", none)).alias("base_score"),
        (F.col("path") + F.col("split") + F.coalesce("rare_split", none)).alias("score"))
