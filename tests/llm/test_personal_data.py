"""Personal data: known forms against plain patterns, learnt contexts on made-up texts."""

import random
import re

from carelens.llm.personal_data import KINDS, find_personal_data, personal_data_job

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    for kind in KINDS:
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 8 <= len(digits) <= 15):
                yield kind, m.start(), m.end(), m[0]


def test_known_forms_match_plain_patterns(spark):
    # made up: pieces of identifiers in random order
    pieces = ["a", "B.", "@", "@x.org", "_", "é", "😀", " ", "\n", "-", ".", "+", "(", ")", "12", "255", "256.1", "1.2.3.4", "4111 1111 1111 1111",
              "4111111111111111", "+1 (212) 555-0100", "0000", "7"]
    rng = random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(3000)]
    texts += [None, "", "a" * 900, "1" * 900, "1 " * 900, "1.2.3.4 " * 900]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: [tuple(s) for s in r.known] for r in find_personal_data(rows).collect()}
    assert found == {i: list(plain_spans(t)) for i, t in enumerate(texts)}


def test_long_texts_are_read_once(spark):
    texts = ["a" * 300_000, "1" * 300_000, "+" * 300_000, "a.b" * 100_000, "x@" + "a." * 100_000 + "b", "1 " * 100_000, "a@" * 100_000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.known] for r in find_personal_data(rows).collect()}
    assert found == {i: [("email", 0, len(t))] if i == 4 else [] for i, t in enumerate(texts)}


def _calls(rng):
    """Made-up texts: phone numbers with and without a country code in the same context, and order numbers."""
    texts = [f"Text {n}. Please call me at +1 212 555 {n:04d} today." for n in range(30)]
    texts += [f"If late, call me at 555-{n:04d} instead." for n in range(10)]
    texts += [f"Your order number is {rng.randrange(10**7, 10**8)} as of now." for _ in range(60)]
    return texts + ["Number 555-0003 again.", "Room 12, 1999, call me at noon."]


def test_contexts_find_other_numbers(spark):
    texts = _calls(random.Random(1))
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(35, texts[35])], "doc_id long, text string")
    found = find_personal_data(rows).collect()
    assert len(found) == len(texts) + 1
    learnt = {(r.doc_id, s.kind, s.value) for r in found for s in r.learnt}
    assert learnt == {(30 + n, "phone", f"555-{n:04d}") for n in range(10)} | {(100, "phone", "555-0003")}
    assert all(texts[r.doc_id][s.start:s.end] == s.value for r in found for s in r.learnt)
    assert sorted(len(r.learnt) for r in found if r.doc_id == 35) == [1, 1]


def test_empty_table_and_clashing_columns(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, row int, id int")
    assert find_personal_data(empty).collect() == []
    clashing = spark.createDataFrame([(None, "me@mail.org", 1, 2)], "doc_id long, text string, row int, id int")
    clashing.write.parquet(str(tmp_path / "documents.parquet"))
    row = personal_data_job(spark, str(tmp_path)).first()
    assert (row.doc_id, row.n_email, row.spans) == (None, 1, "email:0:11")
