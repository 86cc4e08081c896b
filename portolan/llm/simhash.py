"""SimHash near-duplicate groups by the generalised pigeonhole principle.

Each text gets a 64-bit fingerprint from its word shingles. Fingerprints that
differ in at most ``max_distance`` bits are linked, and linked documents form
groups. To find the links, the 64 bits are cut into parts, correlated bits
together, and every part gets its own distance threshold. If the thresholds
add up to ``max_distance - parts + 1``, two linked fingerprints must agree
within the threshold in at least one part. A small dynamic program picks the
number of parts and the thresholds that give the fewest estimated candidates.

Copies share one fingerprint and are one row in the search, so a text repeated
millions of times costs as much as one.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portolan.llm.common import as_bytes, map_batches, text_key, type_of
from portolan.operators.graph import connected_components
from portolan.sources.files import written

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Unsigned SimHash of a UTF-8 text: a bit is 1 if it is set in over half the shingle hashes.

    Only ASCII letters are lower-cased and only ASCII white space separates
    words. A text of fewer words than a shingle is one shingle; one without
    words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, grams), repeat(HASH_SEED)), np.uint64)
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, simhash)`` for every document, the fingerprint as a signed 64-bit number."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            marks = np.array([fingerprint(t, shingle) for t in as_bytes(batch.column("text"))], np.uint64)
            return [batch.column("doc_id"), pa.array(marks.view(np.int64))]
        return work

    schema = f"doc_id {type_of(docs, 'doc_id')}, simhash bigint"
    return map_batches(docs.select("doc_id", "text"), schema, make, text="text")


def bit_moments(marks: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and how often each two bits are set together (64 x 64)."""
    def make():
        def work(batch: pa.RecordBatch) -> list:
            bits = np.unpackbits(batch.column("simhash").to_numpy().view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            return [[batch.num_rows], [(bits.T @ bits).ravel().astype(np.int64)]]
        return work

    sums = map_batches(marks.select("simhash"), "n bigint, pairs array<bigint>", make)
    cells = (sums.select("n", F.posexplode("pairs").alias("cell", "together"))
             .groupBy("cell").agg(F.sum("n").alias("n"), F.sum("together").alias("together")).collect())
    pairs = np.zeros(BITS * BITS)
    for row in cells:
        pairs[row["cell"]] = row["together"]
    return (int(cells[0]["n"]) if cells else 0), pairs.reshape(BITS, BITS)


def correlated_parts(n: int, pairs: np.ndarray, parts: int) -> list[list[int]]:
    """Cut the bits into ``parts`` of near-equal width, each grown from one bit by its strongest correlations."""
    share = np.diag(pairs) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    strength = np.abs(pairs / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    left, out = list(range(BITS)), []
    for k in range(parts):
        width = len(left) // (parts - k)
        group = [left.pop(0)]
        while len(group) < width:
            best = max(left, key=lambda b: strength[b, group].sum())
            left.remove(best)
            group.append(best)
        out.append(sorted(group))
    return out


def part_value(bits: list[int]) -> F.Column:
    """The bits of a part, others cleared, as a signed 64-bit number."""
    return F.col("simhash").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def allocate(costs: list[list[float]], total: int) -> tuple[float, list[int]]:
    """Thresholds of at least -1 (a part left out) that add up to ``total`` at the least cost.

    ``costs[i][t + 1]`` is the estimated cost of part ``i`` at threshold ``t``.
    """
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for part in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(part, -1):
                if spent + t not in step or cost + more < step[spent + t][0]:
                    step[spent + t] = (cost + more, [*chosen, t])
        best = step
    return best[total]


def plan_search(marks: DataFrame, max_distance: int, most_parts: int = 4) -> list[tuple[list[int], int]]:
    """The parts to search and their thresholds, chosen by estimated candidate counts.

    Candidates at threshold 0 are counted from the values of each part over
    all fingerprints. Wider thresholds scale that count by the odds of single
    bits differing. Each probe also costs one row.
    """
    n, pairs = bit_moments(marks)
    layouts = [correlated_parts(n, pairs, m) for m in range(1, most_parts + 1) if m <= max_distance + 2]
    wanted = [(i, j, bits) for i, layout in enumerate(layouts) for j, bits in enumerate(layout)]
    keyed = marks.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("k"), part_value(bits).alias("v")) for k, (_, _, bits) in enumerate(wanted)])).alias("x"))
    same = dict(keyed.groupBy("x.k", "x.v").agg(F.count(F.lit(1)).cast("double").alias("c"))
                .groupBy("k").agg(F.sum(F.col("c") * F.col("c"))).collect())
    share = np.diag(pairs) / max(n, 1)
    odds = 2 * share * (1 - share) / np.maximum(1 - 2 * share * (1 - share), 1e-9)
    plans = []
    for i, layout in enumerate(layouts):
        costs = []
        for j, bits in enumerate(layout):
            k = next(k for k, (a, b, _) in enumerate(wanted) if (a, b) == (i, j))
            grown, probes, part = 1.0, 1, [0.0]
            for t in range(max_distance + 1):
                if t:
                    grown += odds[bits].sum() ** t / np.prod(range(1, t + 1))
                    probes += len(list(combinations(bits, t)))
                part.append(same.get(k, 0.0) * grown + 2.0 * n * probes)
            costs.append(part)
        cost, chosen = allocate(costs, max_distance - len(layout) + 1)
        plans.append((cost, [(bits, t) for bits, t in zip(layout, chosen) if t >= 0]))
    return min(plans, key=lambda p: p[0])[1]


def find_links(marks: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints, ``a < b``, that differ in at most ``max_distance`` bits.

    ``marks`` has one row per distinct ``simhash``.
    """
    found = None
    for bits, threshold in plan_search(marks, max_distance):
        flips = [_signed(sum(1 << b for b in some)) for t in range(threshold + 1) for some in combinations(bits, t)]
        value = part_value(bits)
        stored = marks.select(value.alias("key"), F.col("simhash").alias("a"))
        probed = marks.select(F.explode(F.array(*[value.bitwiseXOR(F.lit(f)) for f in flips])).alias("key"),
                              F.col("simhash").alias("b"))
        near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
        pairs = stored.join(probed, "key").where((F.col("a") < F.col("b")) & near).select("a", "b")
        found = pairs if found is None else found.unionByName(pairs)
    return found.distinct()


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, simhash, component_id)``: the group of every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over links
    of at most ``max_distance`` bits, the document itself included. NULL and
    empty texts have fingerprint 0 and are linked like any other. Rows that
    share an id count as one document. A document without an id links nothing;
    it gets the group of its fingerprint, or NULL if no other document has it.
    """
    marked = written(fingerprints(docs, shingle), "fingerprints")
    groups = written(marked.groupBy("simhash").agg(F.min("doc_id").alias("node")).where("node is not null"), "distinct-fingerprints")
    links = find_links(groups, max_distance)
    first, second = (groups.select(F.col("simhash").alias(end), F.col("node").alias(name))
                     for end, name in (("a", "src"), ("b", "dst")))
    edges = links.join(first, "a").join(second, "b").select("src", "dst")
    owners = connected_components(groups, edges)
    return (marked.join(groups, "simhash", "left").join(owners, "node", "left")
            .select("doc_id", "simhash", F.col("component").alias("component_id")))


def near_duplicate_report(docs: DataFrame) -> DataFrame:
    """``near_duplicates`` with the fingerprint as 16 lower-case hex digits."""
    return near_duplicates(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_each(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest id of every near-duplicate group; all columns stay.

    Texts that share an id, or have none, are told apart. A text without an id
    stays only if no text of its group has one. Of rows that repeat both id and
    text, one stays.
    """
    key = F.struct(docs["doc_id"].isNull().alias("unnamed"), text_key(docs).alias("key"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), shingle, max_distance)
    kept = written(groups.where(F.col("doc_id") == F.col("component_id")).groupBy(F.col("doc_id.key").alias("_doc"))
                   .agg(F.count(F.lit(1)).alias("_rows")), "kept-documents")

    def rows(which: str) -> DataFrame:
        some = kept.where(which)
        return docs.join(some, text_key(docs) == some["_doc"], "left_semi").select(*docs.columns)

    repeated = "_rows > 1"
    if kept.where(repeated).isEmpty():
        return rows("true")
    return rows("_rows = 1").unionByName(rows(repeated).dropDuplicates(["doc_id", "text"]))
