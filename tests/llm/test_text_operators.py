"""Each operator against a plain version that looks at every text or pair."""

import hashlib
import itertools
import random
import re

import numpy as np
import pyarrow.fs as pafs
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quadrules.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    repeated_passages,
    sharding,
    token_files,
    toxicity,
    warc,
)
from quadrules.llm.encoding import default_tokenizer_file

OPERATORS = {
    "tokens": lambda d, f: token_files.read_token_files(
        token_files.write_token_files(d, f, default_tokenizer_file())
    ),
    "packing": lambda d, f: packing.pack_documents(d, default_tokenizer_file()),
    "shards": lambda d, f: sharding.shard_documents(d, 4),
    "duplicates": lambda d, f: near_duplicates.near_duplicate_groups(d),
    "passages": lambda d, f: repeated_passages.repeated_passages(d),
    "quality": lambda d, f: quality_rules.judge_quality(
        d, d.sparkSession.createDataFrame([], "doc_id long, quality int")
    ),
    "personal": lambda d, f: d.select(
        personal_data.personal_spans(personal_data.fit_tagger(d), F.col("text"))
    ),
    "benchmark": lambda d, f: decontamination.benchmark_passages(
        d, d.select(F.col("doc_id").alias("item_id"), "text").limit(1)
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_and_empty_tables(odd_docs, name, scratch):
    assert OPERATORS[name](odd_docs.limit(0), f"{scratch}/none").count() == 0
    assert OPERATORS[name](odd_docs, f"{scratch}/odd").count() == 4


@pytest.fixture(scope="module")
def ids(texts):
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_token_files_hold_whole_texts(docs, ids, scratch):
    files = token_files.write_token_files(docs, scratch, default_tokenizer_file())
    rows = sorted(token_files.read_token_files(files).collect())
    start = 0
    for row, want in zip(rows, ids, strict=True):
        assert np.frombuffer(row["ids"], "<u4").tolist() == [*want, 0]
        assert row["start"] == start
        start += row["n_tokens"]
    path = files.first()["file"]
    with pafs.LocalFileSystem().open_input_file(path.removeprefix("file:")) as source:
        file = token_files.TokenFile(source)
        one = np.frombuffer(file.read(len(file.doc_ids) - 1), "<u4").tolist()
        assert one == [*ids[file.doc_ids[-1]], 0]


def test_packed_sequences_are_full_and_hold_every_id_once(docs, ids):
    pieces = packing.pack_documents(docs, default_tokenizer_file(), sequence_tokens=64)
    found = {i: [] for i in range(len(ids))}
    for row in sorted(pieces.collect(), key=lambda r: (r["doc_id"], r["start"])):
        assert row["start"] == len(found[row["doc_id"]])
        found[row["doc_id"]] += np.frombuffer(row["ids"], "<u4").tolist()
    assert found == {i: [*x, 1] for i, x in enumerate(ids)}
    sizes = [len(r["ids"]) // 4 for r in packing.packed_sequences(pieces).orderBy("sequence_id").collect()]
    assert set(sizes[:-1]) == {64}


def test_shards_are_even_and_gapless(docs, texts):
    rows = sharding.shard_documents(docs, 4).collect()
    sizes, slots = [0] * 4, [[] for _ in range(4)]
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for s in slots)
    assert max(sizes) - min(sizes) <= 2 * max(r["size"] for r in rows)


def groups_by_all_pairs(texts, percent=85):
    """The number of shingles and the component of each text."""
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if group[a] != group[b] and sets[a]:
            common = len(sets[a] & sets[b])
            if 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_near_duplicates_equal_comparing_all_pairs(docs, texts):
    rows = near_duplicates.near_duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == groups_by_all_pairs(texts)


def test_thousands_of_edited_copies_are_linked_by_their_original(spark):
    """Copies resemble the original, but not each other; some are edited too much for a link."""
    rng = random.Random(5)
    original = [f"w{i}" for i in range(1000)]
    texts = [" ".join(original)]
    for n in range(2000):
        copy = list(original)
        for k in rng.sample(range(1000), 25 if n % 100 == 7 else 10):
            copy[k] = f"edit{n}.{k}"
        texts.append(" ".join(copy))
    want = groups_by_all_pairs(texts)
    assert len({g for _, g in want.values()}) == 21
    rows = near_duplicates.near_duplicate_groups(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == want


def test_repeated_passages_equal_looking_at_every_window(docs, texts):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        windows = [tuple(words[j : j + 50]) for j in range(len(words) - 49)]
        gone = {k for j, w in enumerate(windows) if w in seen for k in range(j, j + 50)}
        seen.update(windows)
        left = b" ".join(w for k, w in enumerate(words) if k not in gone)
        want[i] = (len(words), len(gone), hashlib.sha256(left).hexdigest())
    rows = repeated_passages.repeated_passages(docs).collect()
    assert {r["doc_id"]: tuple(r[1:4]) for r in rows} == want
    assert any(0 < n < size for size, n, _ in want.values())


def test_difference_cover_has_every_difference():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert len({(a - b) % period for a in cover for b in cover}) == period


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_benchmark_passages_equal_looking_for_each_phrase(spark, docs, texts, block_bytes):
    words = [decontamination.plain_words(t) for t in texts]
    items = {"a": " ".join(texts[26].split()[25:45]), "b": "E'S", "c": None, "d": texts[30]}
    table = spark.createDataFrame(list(items.items()), "item_id string, text string")
    found = decontamination.benchmark_passages(docs, table, block_bytes=block_bytes)
    cut = decontamination.without_places(F.col("text"), F.col("found.places"))
    for row in found.withColumn("cut", cut).collect():
        own, hit, names = words[row["doc_id"]], set(), set()
        for name, text in items.items():
            w = decontamination.plain_words(text)
            for p in {tuple(w[i : i + 10]) for i in range(max(1, len(w) - 9))} if w else ():
                for i in range(len(own) - len(p) + 1):
                    if tuple(own[i : i + len(p)]) == p:
                        hit.update(range(i, i + len(p)))
                        names.add(name)
        spans = row["found"]["spans"]
        assert {k for s in spans for k in range(s["start"], s["end"])} == hit
        assert row["found"]["items"] == sorted(names)
        left = [w for k, w in enumerate(own) if k not in hit]
        assert decontamination.plain_words(row["cut"]) == left


def test_quality_measures_and_binomial_bound(spark, docs, texts):
    labels = spark.createDataFrame([(0, 1)], "doc_id long, quality int")
    for r in quality_rules.judge_quality(docs, labels).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        again = {
            k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(i, i + 8)
        }
        assert (r["n_words"], r["n_repeat_words"]) == (len(words), len(again))
        assert r["kept"] is not r["base_failed"]  # one label proves no cut-off
    tail = quality_rules.binomial_tail_log(F.lit(2).cast("long"), F.lit(10).cast("long"), 0.25)
    assert abs(spark.range(1).select(F.exp(tail)).first()[0] - 0.5255928) < 1e-6


def test_patterns_and_masks(spark):
    # Made-up addresses and numbers.
    text = (
        "é a.b@c.example.org or +1 (212) 555-0100 at 10.0.0.300 and 10.0.0.3 "
        "with 4111 1111 1111 1111 not 4111111111111112, a@b, +12"
    )
    spans = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert spans == [
        ("email", "a.b@c.example.org"),
        ("ip", "10.0.0.3"),
        ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"),
    ]
    df = spark.createDataFrame([("call é x@y.org now",), (None,)], "text string")
    found = df.withColumn("s", personal_data.personal_spans(None, F.col("text")))
    masked = found.select(personal_data.masked(F.col("text"), F.col("s.base"))).collect()
    assert [r[0] for r in masked] == ["call é <email> now", None]


def test_severity_on_held_out_texts(spark):
    # Invented words stand for insults.
    rows = [
        (i, f"plain words number w{i % 17} " + "zork blarg " * (i % 4 == 0), int(i % 4 == 0))
        for i in range(400)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_severity(docs.drop("toxic"), docs.filter("doc_id < 300").drop("text"))
    held = docs.filter("doc_id >= 300").withColumn("s", toxicity.severity(model, F.col("text")))
    assert held.filter("s.toxic != (toxic = 1)").count() == 0
    assert list(model.thresholds) == sorted(model.thresholds)


def test_derived_records_refer_to_their_response(spark, scratch):
    page = b"<title>T&amp;</title><script>x</script><p>One<b>two</b></p><a href='/u'>L</a>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n" + page
    rows = [("<urn:uuid:1>", "http://a.example/", "2026-01-01T00:00:00Z", block), ("r", None, None, None)]
    responses = spark.createDataFrame(
        rows, "record_id string, target_uri string, date string, block binary"
    )
    records = warc.derived_records(responses)
    found = {(r["refers_to"], r["type"]): r for r in records.collect()}
    assert len(found) == 4
    text = found["<urn:uuid:1>", "conversion"]
    assert text["block"] == "T&\nOnetwo\nL"
    assert text["source_payload_digest"] == warc.digest(page)
    assert text["source_headers"] == {"content-type": "text/html"}
    files = warc.write_warc_files(records, scratch).collect()
    assert sum(f["n_records"] for f in files) == 4
