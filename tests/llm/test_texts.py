"""Text operators against brute-force versions, on small made-up rows."""

import hashlib
import math
import os
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from portolan.llm import decontaminate, hmm, lines, packing, quality, repeats, simhash

ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "ab" * 300), (904, "x" * 201), (905, "É ß Σ the end.\n" * 3)]


@pytest.fixture(scope="module")
def texts():
    """Invented words with shared passages, copies and odd rows."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdeé") for _ in range(pick.randint(1, 7))) for _ in range(300)]
    passage = " ".join(pick.choices(words, k=400))
    rows = []
    for i in range(60):
        at = pick.randint(0, 1500)
        rows.append((i, " ".join(pick.choices(words, k=pick.randint(1, 40))) + "\n" + passage[at:at + pick.randint(50, 500)]))
    return rows + [(100 + i, text) for i, text in rows[:5]] + ODD


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The rows with columns whose names clash with inner ones."""
    return spark.createDataFrame([(i, t, "s", 1, 2) for i, t in texts],
                                 "doc_id long, text string, source string, first int, node int").repartition(3)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def by_id(df):
    return {row[0]: tuple(row)[1:] for row in df.collect()}


def removal(rows, length):
    data = {i: (t or "").encode() for i, t in rows}
    seen = Counter(b[i:i + length] for b in data.values() for i in range(len(b) - length + 1))
    out = {}
    for key, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        out[key] = (len(b), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("most", [4000, 2])
def test_repeated_strings(docs, texts, monkeypatch, most):
    monkeypatch.setattr(repeats, "ANCHOR_PIECES", most)  # 2 sends nearly all through the way for crowded anchors
    assert by_id(repeats.repeat_report(docs)) == removal(texts, repeats.MATCH_BYTES)


def test_matching_statistics():
    parts = [b"banana", b"bandana", b"", b"nab"]
    got = repeats.RunIndex(parts).matching_statistics()
    at = 0
    for k, text in enumerate(parts):
        others = [(j, i) for j, t in enumerate(parts) for i in range(len(t))]
        for i in range(len(text)):
            want = max(len(os.path.commonprefix([text[i:], parts[j][o:]])) for j, o in others if (j, o) != (k, i))
            assert got[at + i] == want
        at += len(text) + 1


def test_near_duplicates(docs, texts):
    marks = {i: simhash.fingerprint((t or "").encode()) for i, t in texts}
    owner = {i: i for i in marks}

    def root(i):
        return i if owner[i] == i else root(owner[i])
    for a in marks:
        for b in marks:
            if (marks[a] ^ marks[b]).bit_count() <= simhash.MAX_DISTANCE:
                x, y = sorted((root(a), root(b)))
                owner[y] = x
    assert by_id(simhash.near_duplicate_report(docs)) == {i: (f"{marks[i]:016x}", root(i)) for i in marks}
    assert {r.doc_id for r in simhash.keep_one_each(docs).collect()} == {root(i) for i in marks}


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_links_at_any_distance(spark, distance):
    pick = random.Random(distance)
    base = [pick.getrandbits(64) for _ in range(10)]
    marks = {b ^ sum(1 << k for k in pick.sample(range(64), pick.randint(0, 4))) for b in base for _ in range(15)}
    signed = sorted(m - (1 << 64) if m >> 63 else m for m in marks)
    got = {tuple(r) for r in simhash.find_links(spark.createDataFrame([(m,) for m in signed], "simhash long"), distance).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) % (1 << 64)).bit_count() <= distance}


def test_leaks(spark, docs, texts):
    items = [(1, " ".join(texts[3][1].split()[5:30]).upper()), (2, texts[7][1].split()[2]), (3, None), (4, ""), (None, "the end")]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = {}
    for item, text in items:
        w = [x.decode() for x in decontaminate.words_of((text or "").encode())]
        size = min(len(w), decontaminate.WINDOW_WORDS)
        for i in range(len(w) - size + 1) if w else ():
            found.setdefault(tuple(w[i:i + size]), set()).add(item)
    want = {}
    for key, text in texts:
        w = [x.decode() for x in decontaminate.words_of((text or "").encode())]
        hit, ids = set(), set()
        for gram, owners in found.items():
            for i in range(len(w) - len(gram) + 1):
                if tuple(w[i:i + len(gram)]) == gram:
                    hit |= set(range(i, i + len(gram)))
                    ids |= owners - {None}
        names = ",".join(sorted(map(str, ids)))
        want[key] = (len(w), len(hit), len(ids), hashlib.sha256(names.encode()).hexdigest(), bool(hit))
    assert by_id(decontaminate.leak_report(docs, table)) == want
    whole, cut = (by_id(decontaminate.find_leaks(docs, table, block_words=n)) for n in (1000, 3))
    assert {k: (v[0], v[1], set(v[2])) for k, v in whole.items()} == {k: (v[0], v[1], set(v[2])) for k, v in cut.items()}
    assert decontaminate.remove_leaks(docs, table).columns == docs.columns


def test_repeated_lines(spark):
    long, short = " ".join(f"w{i}" for i in range(55)), "just a few words"
    half = [" ".join(f"{c}{i}" for i in range(30)) for c in "ab"]
    rows = [(1, f"{long}\n{short}"), (2, f"start\n {long} \n{short}\nend"), (3, "\n".join(["x", *half, short])),
            (4, "\n".join([*half, short, "y"])), (5, f"{half[0]}\n{short}"), (6, f"{long}\n{long}"), (7, None), (8, "")]
    got = by_id(lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    assert got == {1: (rows[0][1], []), 2: ("start\nend", [1, 2]), 3: (rows[2][1], []), 4: ("y", [0, 1, 2]),
                   5: (rows[4][1], []), 6: ("", [0, 1]), 7: (None, []), 8: ("", [])}


def repeated_by_force(rows, min_words):
    """Lines inside any run of enough words that an earlier place, apart from it, holds too."""
    places, out = {}, {key: set() for key, _ in rows}
    for key, text in sorted(rows):
        lines = [(at, line.strip()) for at, line in enumerate(text.split("\n")) if line.strip()]
        for a in range(len(lines)):
            for b in range(a, len(lines)):
                if sum(len(line.split()) for _, line in lines[a:b + 1]) >= min_words:
                    places.setdefault(tuple(line for _, line in lines[a:b + 1]), []).append((key, lines[a][0], lines[b][0]))
    for found in places.values():
        key, _, end = min(found)
        for other, first, last in found:
            if other != key or first > end:
                out[other] |= set(range(first, last + 1))
    return {key: sorted(gone) for key, gone in out.items()}


def test_repeated_lines_equal_a_search_by_force(spark):
    """Made-up lines of one to four words from a small stock, so that runs repeat, overlap and nest; some are blank."""
    pick = random.Random(3)
    stock = [" ".join(pick.choices("abc", k=pick.randint(1, 4))) for _ in range(6)] + [""]
    rows = [(i, "\n".join(pick.choices(stock, k=pick.randint(0, 25)))) for i in range(60)]
    rows += [(60, "\n".join(rows[3][1].split("\n") * 3)), (61, "a b\n" * 30)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    want = repeated_by_force(rows, 12)
    got = by_id(lines.remove_repeated_lines(table, 12))
    assert {key: value[1] for key, value in got.items()} == want and sum(map(len, want.values())) > 100
    for key, text in rows:
        assert got[key][0] == "\n".join(line for at, line in enumerate(text.split("\n")) if at not in want[key])


def test_very_long_texts_of_blank_and_short_lines():
    assert lines.selected_lines("\n" * 300_000) == {}
    found = lines.selected_lines("x\n" + "\n" * 200_000 + "y\n" * 60_000)
    assert max(last for _, around in found.values() for _, _, last in around) == 260_000


def test_columns_with_clashing_names_stay(spark):
    passage = " ".join(f"w{i}" for i in range(60))
    names = ["doc_id", "text", "removed_lines", "row", "gone", "ranges", "spans", "_doc"]
    table = spark.createDataFrame([(i, passage, *"abcdef") for i in (1, 2)], "doc_id long, " + ", ".join(f"{n} string" for n in names[1:]))
    item = spark.createDataFrame([(1, passage)], "item_id long, text string")
    for result, first in ((lines.remove_repeated_lines(table), passage), (decontaminate.remove_leaks(table, item), "")):
        assert result.columns == names
        assert sorted(map(tuple, result.collect())) == [(1, first, *"abcdef"), (2, "", *"abcdef")]


def test_packing(docs, texts):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(definition)
    ids = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, packing.END_ID], "<u4") for i, t in texts}
    rows = packing.pack(docs, definition, capacity=64).collect()
    total, places = Counter(), {}
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert (len(part), zlib.crc32(part.tobytes()), r.start) == (r.length, r.ids_crc32, 64 * r.piece)
        total[r.doc_id] += r.length
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert total == {i: len(x) for i, x in ids.items()}
    for spots in places.values():
        ends = np.cumsum([n for _, n in sorted(spots)])
        assert [at for at, _ in sorted(spots)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(places) <= -(-sum(total.values()) // 64) + 1


@pytest.mark.parametrize("text", [
    "He said “yes”. Then “no”, “why”?", "only 5€, or 7£.", "well done 🎉! 👍🏽.", "यह हिन्दी, और की।, भी.", "end<|endoftext|> <|endoftext|>. <|startoftext|>!",
    "cafe\u0301, İ. \u0958, x²; ΟΔΟΣ. it's. (a) ...", "½, Ⅷ. 漢字, ไม่."])
def test_word_ids_are_those_of_the_whole_text(text):
    """Made-up texts whose words end in symbols, marks or added tokens before the punctuation."""
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    encoder = packing.WordEncoder(definition)
    assert encoder.direct
    want = encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(encoder.encode(text, b""), "<u4").tolist() == want


def test_forward_recursion_and_expected_counts():
    random_ = np.random.default_rng(1)
    states, symbols = 3, 6
    model = hmm.Hmm(random_.dirichlet(np.ones(states)), random_.dirichlet(np.ones(states), states),
                    random_.dirichlet(np.ones(symbols), states).T.copy())
    sequences = [random_.integers(0, symbols, n) for n in (1, 2, 64, 65, 200)]
    want = []
    for s in sequences:
        state = model.start
        for symbol in s:
            state = (state @ model.move) * model.emit[symbol]
        want.append(math.log(state.sum()))
    blocks = hmm.Blocks(sequences)
    assert np.allclose(blocks.likelihood(model), want)
    first, moves, emissions, found = blocks.expected_counts(model)
    assert found == pytest.approx(sum(want))
    assert np.allclose([first.sum(), moves.sum(), emissions.sum()], [5, 332, 332])
    better = hmm.Hmm(first / first.sum(), moves / moves.sum(axis=1)[:, None], emissions / emissions.sum(axis=0))
    assert blocks.likelihood(better).sum() > sum(want)


def test_text_likelihood(docs, texts):
    words = {i: hmm.tokens_of((t or "").encode()) for i, t in texts}
    train = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    size = sum(train.values())
    got = by_id(hmm.text_likelihood(docs))
    for i, ws in words.items():
        base = sum(math.log10((train[w] + 1) / (size + len(train) + 1)) for w in ws)
        held, n, known, total, base_score, score = got[i]
        assert (held, n, known, total) == (zlib.crc32(str(i).encode()) % 7 == 2, len(ws), sum(w in train for w in ws), size)
        assert base_score == pytest.approx(base) and score < 0


def test_scores_equal_a_sum_over_all_state_paths(spark, monkeypatch):
    """Two states, five words with symbols of their own; all other words split shared symbols by their counts."""
    texts = {0: "a b a c", 1: "the a b end", 2: "", 3: "c unseen a", 4: "b rare rare a d e f", 5: None, 9: "a d the other"}
    monkeypatch.setattr(hmm.Vocabulary.__init__, "__defaults__", (5,))
    random_, models = np.random.default_rng(3), []

    def fixed(encoded, overall, *rest):
        models.append(hmm.Hmm(random_.dirichlet([1, 1]), random_.dirichlet([1, 1], 2), random_.dirichlet(overall * 50 + 0.1, 2).T.copy()))
        return models[0]

    monkeypatch.setattr(hmm, "train", fixed)
    got = by_id(hmm.text_likelihood(spark.createDataFrame(list(texts.items()), "doc_id long, text string")))
    words = {i: hmm.tokens_of((t or "").encode()) for i, t in texts.items()}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 7 != 2 for w in ws)
    own = sorted(counts, key=lambda w: (-counts[w], w))[:5]
    groups = {}
    for w in set(counts) - set(own):
        groups.setdefault(hmm.shared_symbol(w), []).append(counts[w])
    for i, ws in words.items():
        symbols, split = [], 1.0
        for w in ws:
            symbols.append(own.index(w) if w in own else 5 + hmm.shared_symbol(w))
            if w not in own:
                shared = groups.get(hmm.shared_symbol(w), [])
                split *= (counts[w] + 1) / (sum(shared) + len(shared) + 1)
        total = 0.0
        for path in product((0, 1), repeat=len(ws) + 1):
            chance = models[0].start[path[0]]
            for a, b, symbol in zip(path, path[1:], symbols):
                chance *= models[0].move[a, b] * models[0].emit[symbol, b]
            total += chance
        assert got[i][-1] == pytest.approx(math.log10(total * split))


def test_training_gains_on_held_out_texts(spark):
    """Made-up texts in two word orders: the model must beat word frequencies on texts it has not seen."""
    draw = random.Random(2)
    make = lambda words: " ".join(draw.choice(words) for _ in range(60))
    texts = [(i, make(["red", "green", "blue", "grey"] if i % 2 else ["one", "two", "three", "four"])) for i in range(200)]
    rows = [r for r in hmm.text_likelihood(spark.createDataFrame(texts, "doc_id long, text string")).collect() if r.held_out]
    assert len(rows) > 10 and all(r.score > r.base_score + 10 for r in rows)


def test_pieces_are_the_same_in_slices_of_any_size():
    text = np.random.default_rng(2).integers(97, 101, 3000).astype(np.uint8)
    alone = np.array(repeats.anchored_pieces(text, np.array([3000])))
    for size in (10_000, 3_000_000):
        others = np.random.default_rng(size).integers(97, 101, size).astype(np.uint8)
        first, *rest = repeats.anchored_pieces(np.concatenate((others, text)), np.array([size, size + 3000]))
        own = first >= size
        assert np.array_equal(np.array([first[own] - size, *(r[own] for r in rest)]), alone)


def test_word_shares_count_every_word():
    """A regular text of 2,000 words: every other one is upper-case, every fourth one odd."""
    upper, odd = quality.features_of(b"one TWO th-ree FOUR " * 500)[-4:-2]
    assert (upper, odd) == (0.5, 0.25)


def test_quality_ranking(spark):
    """Invented clean and shouted texts; held-out ones must be told apart."""
    pick = random.Random(2)
    rows, labels = [], []
    for i in range(300):
        words = ["".join(pick.choice("aeionrst") for _ in range(5)) for _ in range(60)]
        good = i % 4 != 0
        rows.append((i, " ".join(words) + "." if good else "!! ".join(words).upper()))
        labels.append((i, int(good), None))
    docs = spark.createDataFrame(rows + ODD, "doc_id long, text string")
    got = by_id(quality.quality_scores(docs, spark.createDataFrame(labels + [(900, None, 1)], "doc_id long, quality int, toxic int")))
    assert len(got) == len(rows) + len(ODD) and all(0 <= v[1] <= 1 for v in got.values())
    assert all(got[i][2] == q for i, q, _ in labels)


def test_repeated_and_missing_ids(spark):
    """Made-up documents: a repeated row, an id with two texts, and texts without an id."""
    words = [" ".join(f"{c}{i}" for i in range(60)) for c in "pqr"]
    item = spark.createDataFrame([(1, words[1])], "item_id long, text string")
    rows = [(1, words[0]), (2, f"x\n{words[0]}"), (2, "short"), (3, f"a {words[1]} b"), (3, f"a {words[1]} b"), (3, "c"),
            (None, f"y\n{words[0]}"), (None, f"d {words[1]}"), (None, words[2])]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    texts = lambda df: sorted((tuple(r)[:2] for r in df.collect()), key=str)
    assert texts(decontaminate.remove_leaks(table, item)) == sorted(
        [*rows[:3], (3, "a  b"), (3, "a  b"), (3, "c"), rows[6], (None, "d "), rows[8]], key=str)
    # Rows without an id come first, so theirs is the place that keeps the passage.
    assert texts(lines.remove_repeated_lines(table)) == sorted(
        [(1, ""), (2, "x"), *rows[2:]], key=str)
    groups = simhash.near_duplicates(table)
    assert groups.count() == len(rows)
    assert {r.component_id for r in groups.where("doc_id is null").collect()} == {None}
    marks = {r: simhash.fingerprint(r[1].encode()) for r in rows}
    near = lambda r, q: (marks[r] ^ marks[q]).bit_count() <= simhash.MAX_DISTANCE
    order = lambda r: (r[0] is None, r[0] or 0)
    apart = {r for r in marks if not any(near(r, q) for q in marks if q != r)}
    kept = texts(simhash.keep_one_each(table))
    assert len(kept) == len(set(kept)) and apart <= set(kept) and {(1, words[0]), (3, "c")} <= set(kept)
    assert all(any(near(r, k) and order(k) <= order(r) for k in kept) for r in marks)


def test_texts_without_unique_ids_are_judged_one_by_one(spark):
    """Made-up documents: ids that are missing or repeated must not change what a text gets."""
    pick = random.Random(8)
    words = ["".join(pick.choice("abcde") for _ in range(6)) for _ in range(400)]
    rows = [" ".join(pick.choices(words, k=60)) for _ in range(12)]
    rows += [f"{rows[0]} {rows[1]}", rows[2], rows[2]]
    plain = removal(list(enumerate(rows)), repeats.MATCH_BYTES)
    ids = [None, None, 7, 7, None, 5, 5, 5, 8, 9, None, 10, 7, 11, 11]
    table = spark.createDataFrame(list(zip(ids, rows)), "doc_id long, text string").repartition(3)
    got = sorted((tuple(r) for r in repeats.repeat_report(table).collect()), key=str)
    assert got == sorted(((i, *plain[k]) for k, i in enumerate(ids)), key=str)

    scores = hmm.text_likelihood(table).collect()
    train = Counter(w for i, t in zip(ids, rows) if i is None or zlib.crc32(str(i).encode()) % 7 != 2 for w in hmm.tokens_of(t.encode()))
    size = sum(train.values())
    want = sorted(sum(math.log10((train[w] + 1) / (size + len(train) + 1)) for w in hmm.tokens_of(t.encode())) for t in rows)
    assert sorted(r.base_score for r in scores) == pytest.approx(want)

    labels = spark.createDataFrame([(7, 1), (5, 0)], "doc_id long, quality int")
    assert quality.quality_scores(table, labels).count() == len(rows)
    unranked = quality.keep_good(table, labels.where("false"))  # without labels every document passes
    assert sorted(r.text for r in unranked.collect()) == sorted(rows)

    items = spark.createDataFrame([(1, rows[3]), (2, rows[4])], "item_id long, text string")
    one, several = (sorted((r.doc_id or 0, r.text_hash, r.n_words, str(r.spans), sorted(r["items"])) for r in
                           decontaminate.find_leaks(table, items, block_words=n).collect()) for n in (1000, 60))
    assert one == several and len(one) == len(rows)


def test_empty_tables(spark, nothing):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read()
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, quality int")
    for result in (repeats.repeat_report(nothing), simhash.near_duplicate_report(nothing), decontaminate.leak_report(nothing, items),
                   lines.line_report(nothing), packing.pack(nothing, definition), hmm.text_likelihood(nothing),
                   quality.quality_scores(nothing, labels)):
        assert result.count() == 0
