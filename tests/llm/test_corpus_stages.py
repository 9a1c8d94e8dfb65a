import random

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, run
from quadrules.llm.encoding import default_tokenizer_file


def test_documents_with_four_fifths_in_common_are_near_duplicates(spark):
    words = [f"w{i}" for i in range(104)]
    near = words[:93] + [f"v{i}" for i in range(11)]  # 89 of 111 shingles
    far = words[:88] + [f"u{i}" for i in range(16)]  # 84 of 116 shingles
    rows = [(i, " ".join(w)) for i, w in enumerate((words, near, far))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["doc_id"] for r in drop_near_duplicates(spark, docs, "").collect()) == [0, 2]


def test_rows_with_the_same_id_are_judged_one_by_one(spark):
    rows = [(1, "a text"), (2, "a text"), (2, "one of its own"), (3, "twice"), (3, "twice"), (None, "a text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r["text"] for r in found) == ["a text", "one of its own", "twice"]


def test_all_stages_from_documents_to_sequences(spark, scratch):
    """Toxic texts and copies go, benchmark passages and addresses are cut out, the rest stays.

    All words and addresses are made up; two invented words stand for insults.
    """
    rng = random.Random(9)

    def words(n):
        return " ".join("".join(rng.choices("abdeiklmnoprstu", k=6)) for _ in range(n))

    item = words(14)
    texts = {i: words(40) + (" zork blarg zork" if i % 4 == 0 else "") for i in range(300)}
    texts |= {301: texts[1], 302: f"{words(30)} {item} {words(30)}", 303: f"write to some.one@mail.example {words(30)}"}
    texts |= {304: None, 305: ""}
    tables = {
        "documents": ([(i, t, len(t or "")) for i, t in texts.items()], "doc_id long, text string, n_chars long"),
        "labels": ([(i, 1, int(i % 4 == 0)) for i in range(200)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("q1", item)], "item_id string, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/{name}.parquet")
    found = {}
    for r in sorted(run(spark, scratch).collect(), key=lambda r: (r["doc_id"], r["start"])):
        found[r["doc_id"]] = found.get(r["doc_id"], b"") + r["ids"]
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    out = {i: tokenizer.decode(np.frombuffer(ids, "<u4").tolist()[:-1]) for i, ids in found.items()}
    clean = {i: t for i, t in texts.items() if i < 300 and i % 4}
    assert {i: out.get(i) for i in clean} == clean
    assert set(out) == set(clean) | {302, 303, 304, 305}
    assert item not in out[302] and out[302].split() == texts[302].replace(item, "").split()
    assert out[303] == texts[303].replace("some.one@mail.example", "<email>")
    assert out[304] == out[305] == ""
