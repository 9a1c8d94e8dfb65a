"""What the operators learn from data: the tagger of personal data, and proven cut-offs."""

import random
import re

import pytest

from quadrules.llm import personal_data, quality_rules


def contact_texts(seed, n):
    """Made-up addresses and numbers between made-up words."""
    rng = random.Random(seed)

    def digits(k):
        return "".join(rng.choices("0123456789", k=k))

    def words(k):
        return " ".join("".join(rng.choices("abcdefghilmnorstu", k=rng.randrange(2, 9))) for _ in range(k))

    found = []
    for _ in range(n):
        phone = f"+1 ({digits(3)}) 555-{digits(4)}"
        email = f"{words(1)}.{words(1)}@{words(1)}.example"
        year, price = f"19{digits(2)}", f"{digits(2)}.{digits(2)}"
        parts = [phone, email, year, price]
        rng.shuffle(parts)
        found.append(" ".join(f"{words(rng.randrange(3, 30))} {p}" for p in parts) + " " + words(5))
    return found


def test_tagger_finds_held_out_spans_and_numbers_without_country_code(spark):
    docs = spark.createDataFrame(list(enumerate(contact_texts(1, 400))), "doc_id long, text string")
    tagger = personal_data.fit_tagger(docs)
    held = contact_texts(2, 100)
    want = [set(personal_data.pattern_spans(t)) for t in held]
    found = [set(s) for s in personal_data._tagged_spans(tagger, held)]
    hits = sum(len(w & f) for w, f in zip(want, found, strict=True))
    assert hits >= 0.8 * sum(map(len, want))
    assert hits >= 0.8 * sum(map(len, found))

    # The patterns ask for a plus sign; the tagger adds what looks like a number without it.
    bare = [t.replace("+1 (", "(") for t in held]
    rows = spark.createDataFrame([(t,) for t in bare], "text string")
    spans = rows.select("text", personal_data.personal_spans(tagger, rows["text"]).alias("s")).collect()
    added = [r["text"][s["start"] : s["end"]] for r in spans for s in r["s"]["added"]]
    assert sum(bool(re.fullmatch(r"\(\d{3}\) 555-\d{4}", a)) for a in added) >= 50


EXPRESSIONS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_pattern_spans_equal_plain_expressions():
    rng = random.Random(4)
    letters = ["a", "@", ".", "-", "+", " ", "(", ")", "0", "12", "255", "4111111111111111", "é", "%"]
    for _ in range(20_000):
        text = "".join(rng.choices(letters, k=rng.randrange(1, 25)))
        want = [
            (k, *m.span())
            for k, kind in enumerate(personal_data.KINDS)
            for m in re.finditer(EXPRESSIONS[kind], text)
            if personal_data.is_valid(kind, m[0])
        ]
        assert sorted(personal_data.pattern_spans(text)) == sorted(want), text


@pytest.mark.parametrize("number,valid", [("4111111111111111", True), ("4111111111111112", False)])
def test_card_numbers_need_their_check_digit(number, valid):
    assert personal_data.is_valid("card", number) is valid


def test_enough_good_labels_prove_a_cutoff_for_their_stratum_alone(spark):
    """700 good texts without symbols allow the strictest cut-off for theirs. The empty
    stratum has them; texts without a stratum have no labels and lose nothing."""
    plain = " ".join(f"word{chr(97 + i)}" for i in range(25))
    noisy = plain + " #" * 6
    rows = [(i, plain, "") for i in range(700)]
    rows += [(1000, noisy, ""), (1001, noisy, None), (1002, plain, None), (1003, "few words #", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, 1) for i in range(700)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs, labels).collect()}
    assert len(kept) == len(rows) and all(kept[i] for i in range(700))
    assert [kept[i] for i in range(1000, 1004)] == [False, True, True, False]
    few = quality_rules.judge_quality(docs, labels.filter("doc_id < 100"))
    assert few.filter("doc_id = 1000").first()["kept"]  # too few labels prove nothing
