"""Tokens of two tokenizers that end together, against a plain walk over byte offsets."""

import hashlib
from collections import Counter

import numpy as np
import pytest

from portolan.llm import alignment
from portolan.llm.jobs import tokenizer_definition, tokenizer_model


@pytest.fixture(scope="module")
def tokenizers():
    return tokenizer_definition(name="byte_bpe_50k.json"), tokenizer_model()


def _ends(ids, spelling):
    return np.cumsum([len(spelling[i]) for i in ids]).tolist()


def _expected(texts, aligner):
    a_side, b_side = aligner.sides
    rows, links, pairs = [], [], Counter()
    for text in texts:
        a = a_side.whole.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.model.encode(text) if text else []
        if text and not all(b"".join(side.bytes_of[i] for i in ids) == b" " + text.encode() for side, ids in ((a_side, a), (b_side, b))):
            a, b = [], []
        ends_a, ends_b = _ends(a, a_side.bytes_of), _ends(b, b_side.bytes_of)
        own = [(x, y) for x, i in zip(a, ends_a) for y, j in zip(b, ends_b) if i == j]
        groups, before = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            parts = (",".join(str(t) for t, e in zip(ids, ends) if before < e <= end) for ids, ends in ((a, ends_a), (b, ends_b)))
            groups.append("|".join(parts))
            before = end
        rows.append([len(a), len(b), len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""])
        links.append(own)
        pairs.update(own)
    best = Counter()
    for (_, b), n in pairs.items():
        best[b] = max(best[b], n)
    return [(i, *r[:4], sum(pairs[p] == best[p[1]] for p in own), sum(pairs[p] for p in own), r[4])
            for i, (r, own) in enumerate(zip(rows, links))]


TEXTS = ["The cat sat on the mat.", "The cat sat on the mat.", None, "", " ", "x", "  two  spaces \n\n and\tlines  ", "naïve café, déjà vu: 12345",
         "汉字 and かな 😀😀", "a literal ▁ mark", "<|endoftext|> and <s> are plain text here", "antidisestablishmentarianism " * 40, " 　odd blanks​",
         "tail blank ", "a" * 5000, " " * 3000 + "x"]


@pytest.mark.parametrize("common", [alignment.COMMON, 20, 1])
def test_links_counts_and_groups(spark, tokenizers, common):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int").repartition(3)
    got = alignment.align_tokenizers(docs, *tokenizers, common=common)
    assert sorted(map(tuple, got.collect())) == _expected(TEXTS, alignment.Aligner(*tokenizers))


def test_rows_without_an_id_and_empty_tables(spark, tokenizers):
    docs = spark.createDataFrame([(None, "one two"), (None, "one two"), (3, None), (3, "two")], "doc_id long, text string")
    got = alignment.align_tokenizers(docs, *tokenizers).collect()
    assert sorted((r.doc_id or -1, r.n_links) for r in got) == [(-1, 2), (-1, 2), (3, 0), (3, 1)]
    assert alignment.align_tokenizers(docs.where("false"), *tokenizers).count() == 0


def test_word_by_word_equals_whole_texts(tokenizers):
    """Blanks of all kinds between short words, drawn at random."""
    random, parts = np.random.default_rng(5), ["a", "b ", " ", "  ", "\n", " \n", "é", "<0x41>", "'s", "12", "漢", " ", "　", ".", "\t", "the", " of", "​"]
    aligner = alignment.Aligner(*tokenizers)
    texts = ["".join(random.choice(parts, random.integers(1, 30))) for _ in range(3000)]
    for ids, side in zip(aligner.tokens(texts), aligner.sides):
        whole = side.model.encode(texts) if hasattr(side, "model") else [e.ids for e in side.whole.encode_batch([" " + t for t in texts], add_special_tokens=False)]
        assert ids.to_pylist() == whole
