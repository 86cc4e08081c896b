"""Archives, vectors and secrets on small made-up rows."""

import hashlib

import numpy as np

from portolan.llm import secrets, vectors, warc


def test_archives_round_trip(spark):
    """Payloads longer than a chunk, copies, and one that looks like an archive itself."""
    long, tricky = "é" * 90_000, f"<p>\r\n\r\n{warc.DELIMITER}response\r\n\r\n" * 20
    html = [long, tricky, None, "", "short", "short", "c" * 100, "c" * 100, "c" * 100, "end\r\n\r\n" * 50, long]
    pages = spark.createDataFrame([(i, None if i == 4 else f"http://a.example/ü{i}\r\n", h, 1) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload int").repartition(3)
    want = {}
    for i, h in enumerate(html):
        data = (h or "").encode()
        first = html.index(h) if len(data) >= warc.REVISIT_BYTES else i
        want[i] = (len(data), hashlib.sha256(data).hexdigest(), "response" if first == i else "revisit", None if first == i else first)
    assert {r[0]: tuple(r)[1:] for r in warc.archive_round_trip(pages).collect()} == want
    assert warc.archive_round_trip(pages.where("false")).count() == 0


def test_pages_without_an_id_and_repeated_rows(spark):
    long, other = "long page " * 20_000, "other page " * 20_000
    rows = [(None, None, long), (None, None, other), (None, None, None), (1, "u", long), (1, "u", long), (2, "u", long), (2, "u", long),
            (2, "v", other), (3, None, other)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    got = sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archive_round_trip(pages).collect()), key=str)
    assert got == sorted([(None, len(long), "response", None), (None, len(other), "response", None), (None, 0, "response", None),
                          *[(1, len(long), "response", None)] * 2, *[(2, len(long), "revisit", 1)] * 2,
                          (2, len(other), "response", None), (3, len(other), "revisit", 2)], key=str)


def test_running_digests():
    data = bytes(range(256)) * 10
    parts = list(warc.chunks(memoryview(data), 1000))
    assert b"".join(p for p, _ in parts) == data
    assert [d for _, d in parts] == [hashlib.sha256(data[:n]).hexdigest() for n in (1000, 2000, 2560)]


def test_long_payload_is_written_in_bounded_parts():
    payload = memoryview(b"made-up page " * 500_000)
    made = []

    def records():
        for record in warc.records_of(1, "u", payload, None, "2024-01-01T00:00:00Z"):
            made.append(len(record))
            yield record

    taken = 0
    for part in warc.bounded(records()):
        taken += len(part)
        assert taken == len(made) and sum(map(len, part)) < warc.BATCH_BYTES + 2 * warc.CHUNK_BYTES
    assert taken == -(-len(payload) // warc.CHUNK_BYTES)


def test_near_duplicate_vectors(spark):
    random = np.random.default_rng(4)
    base = random.normal(size=(12, 8))
    values = np.concatenate([base + random.normal(size=base.shape) * s for s in (0, 0.05, 0.1, 0.2)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 3 % 2) for i, v in enumerate(values)]
    odd = [(100, None, 0), (101, [], 0), (102, [0.0] * 8, 0), (103, [float("nan")] * 8, 0), (104, [None] * 8, 1),
           (105, rows[0][1], None), (106, [1.0, 2.0], 0), (107, [1.0, 2.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    unit = values.astype(float) / np.linalg.norm(values.astype(float), axis=1)[:, None]
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= vectors.THRESHOLD) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    group = vectors.smallest_reachable(np.arange(len(rows)), *np.nonzero(linked))
    want = {i: (int(linked[i].sum()), int(group[i]), group[i] == i) for i in range(len(rows))}
    want |= {i: (0, i, True) for i in range(100, 106)} | {106: (1, 106, True), 107: (1, 106, False)}
    assert linked.any()
    for size in (vectors.BLOCK_ROWS, 5):
        assert {r[0]: tuple(r)[1:] for r in vectors.near_duplicate_vectors(table, block_rows=size).collect()} == want
    assert vectors.near_duplicate_vectors(table.where("false")).count() == 0


def test_error_bound_covers_true_product():
    unit = np.random.default_rng(3).normal(size=(200, 70))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    small, scale, error = vectors.quantise(unit)
    rough = vectors.integer_products(small, small) * scale[:, None] * scale
    assert (np.abs(rough - unit @ unit.T) <= error[:, None] + error + error[:, None] * error + 1e-12).all()


def test_secret_forest(spark):
    """Invented keys among long words; documents that were not labelled must be told apart."""
    rows, labels = [], []
    for i in range(120):
        key = hashlib.sha1(str(i).encode()).hexdigest()
        value = f'token = "{key}"' if i % 2 else "unmistakablylongwordwithoutend"
        rows.append((i, f"some common words before {value} and after it", "a/b"))
        if i < 80:
            labels.append((i, 6 if i % 2 else 4, i % 2))
    docs = spark.createDataFrame(rows + [(900, None, None), (901, "", "x")], "doc_id long, text string, source string")
    marks = spark.createDataFrame(labels, "doc_id long, position int, secret int")
    got = {r.doc_id: r.secret for r in secrets.find_secrets(docs, marks).collect()}
    assert got == {i: i % 2 == 1 for i in range(120)}
    assert all(r.secret for r in secrets.find_secrets(docs, marks.where("false")).collect())
    assert secrets.find_secrets(docs.where("false"), marks.where("false")).count() == 0


def test_every_value_of_a_word_is_a_candidate(spark):
    """Made-up keys behind a path, long JSON names and other values of the same word."""
    key, other = hashlib.sha1(b"a").hexdigest(), hashlib.sha1(b"b").hexdigest()
    rows = [(1, f"see https://host.example.com/reports/2024/summary?token={key} now", "p"),
            (2, f'{{"a_rather_long_setting_name":"{key}","x":1,"the_second_setting_name":"{other}"}}', "p"), (3, f"{key},é,{other}", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {(r.doc_id, r.position, r.run): (r.value, r.before, r.after) for r in secrets.candidates(docs).collect()}
    assert found == {
        (1, 1, 0): ("com/reports/2024/summary", " see https://host.example.", "?token="),
        (1, 1, 1): (key, "com/reports/2024/summary?token=", "now"),
        (2, 0, 0): ("a_rather_long_setting_name", '  {"', '":"'), (2, 0, 1): (key, 'a_rather_long_setting_name":"', '","x":1,"'),
        (2, 0, 2): ("the_second_setting_name", f'{key}","x":1,"', '":"'), (2, 0, 3): (other, 'the_second_setting_name":"', ""),
        (3, 0, 0): (key, "  ", ",é,"), (3, 0, 1): (other, f"{key},é,", "")}
    marks = spark.createDataFrame([(1, 1, 0, 0), (1, 1, 1, 1), (2, 0, 0, 0), (2, 0, 1, 1)], "doc_id long, position int, run int, secret int")
    assert secrets.find_secrets(docs, marks).count() == len(found)
