"""The whole corpus pipeline on made-up documents whose way through every stage is known."""

import random

from tokenizers import Tokenizer

import corpus_pipeline
from portolan.llm.jobs import tokenizer_definition


def test_every_stage_takes_effect(spark, tmp_path):
    pick = random.Random(4)
    words = lambda n: " ".join("".join(pick.choice("aeionrst") for _ in range(5)) for _ in range(n))
    passage, leaked = words(60), words(12)
    good = {i: words(70) + "." for i in range(200) if i % 4}
    shouted = {i: "!! ".join(words(70).split()).upper() for i in range(0, 200, 4)}
    first, later, near, leaking = f"{words(70)}\n{passage}", words(70), good[1].capitalize(), (words(40), words(40))
    rows = good | shouted | {300: first, 301: f"{later}\n{passage}", 302: near, 303: f"{leaking[0]} {leaked} {leaking[1]}"}
    kept = good | {300: first, 301: later, 303: f"{leaking[0]}  {leaking[1]}"}

    save = lambda data, schema, name: spark.createDataFrame(data, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save([(i, t, "s", len(t)) for i, t in rows.items()], "doc_id long, text string, source string, n_chars int", "documents")
    save([(i, int(i in good)) for i in good | shouted], "doc_id long, quality int", "labels")
    save([(1, leaked), (2, None)], "item_id long, text string", "benchmark")

    tokenizer = Tokenizer.from_str(tokenizer_definition())
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id: p.length for p in pieces} == {
        i: len(tokenizer.encode(t, add_special_tokens=False).ids) + 1 for i, t in kept.items()}
    assert len(pieces) == len(kept)

    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 4096


def test_empty_documents(spark, tmp_path):
    for name, schema in {"documents": "doc_id long, text string", "labels": "doc_id long, quality int",
                         "benchmark": "item_id long, text string"}.items():
        spark.createDataFrame([], schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
