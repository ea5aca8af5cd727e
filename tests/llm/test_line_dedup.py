"""Line removal against a comparison of all lines, and the banded distance against the full table."""

import random

from carelens.llm import line_dedup

SCHEMA = "doc_id long, text string, repeat_row string"


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def _edited(rng, line, times):
    for _ in range(times):
        at, kind = rng.randrange(len(line) + 1), rng.randrange(3)
        line = line[:at] + (rng.choice("abé") if kind else "") + line[at + (kind != 1):]
    return line


def test_banded_distance_and_keys():
    rng = random.Random(6)
    for _ in range(6000):
        a = "".join(rng.choice("abé") for _ in range(rng.randrange(30)))
        b = _edited(rng, a, rng.randrange(5)) if rng.random() < 0.8 else "".join(rng.choice("abé") for _ in range(rng.randrange(30)))
        exact = _distance(a, b)
        for edits in (1, 2, 3):
            assert line_dedup.within_edits(a, b, edits) == (exact <= edits), (a, b, edits)
            if exact <= edits and min(len(a), len(b)) > 2 * edits:
                assert {*line_dedup.line_keys(a, edits)} & {*line_dedup.line_keys(b, edits)}, (a, b, edits)


def test_sketches_change_with_edits_only():
    rng = random.Random(7)
    for _ in range(3000):
        a = "".join(rng.choice("abcdefgh 0123456789é") for _ in range(rng.randrange(1, 60)))
        letters, pairs = (bin((x ^ y) & (1 << 64) - 1).count("1") for x, y in zip(line_dedup.letter_sketch(a), line_dedup.letter_sketch(_edited(rng, a, 2))))
        assert letters <= 4 and pairs <= 8


def test_sketches_of_many_lines_are_those_of_each():
    lines = ["", "one line", "é", "", "another line", "\ud800", ""]
    assert list(zip(*(x.tolist() for x in line_dedup.letter_sketches(lines)))) == [line_dedup.letter_sketch(x) for x in lines]
    assert [len(x) for x in line_dedup.letter_sketches([])] == [0, 0]


def _plain(rows, edits, min_chars):
    lines = sorted({(key, text, n, line) for key, text, _ in rows for n, line in enumerate((text or "").split("\n")) if len(line) >= min_chars},
                   key=lambda x: (x[0] is None, x[0] or 0, x[2]))
    label = list(range(len(lines)))
    changed = True
    near = [(i, j) for i in range(len(lines)) for j in range(i) if abs(len(lines[i][3]) - len(lines[j][3])) <= edits
            and _distance(lines[i][3], lines[j][3]) <= edits]
    while changed:
        changed = False
        for i, j in near:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    gone = {lines[i][:3] for i, low in enumerate(label) if i != low}
    return [(key, None if text is None else "\n".join(x for n, x in enumerate(text.split("\n")) if (key, text, n) not in gone))
            for key, text, _ in rows]


def test_removal_matches_all_pairs(spark):
    rng = random.Random(7)
    pool = ["".join(rng.choice("abcdefg ") for _ in range(rng.randrange(8, 26))) for _ in range(40)]
    rows = [(i, "\n".join(_edited(rng, rng.choice(pool), rng.choice((0, 0, 1, 1, 2, 3))) if rng.random() < 0.7 else _edited(rng, pool[0], 9)
                          for _ in range(rng.randrange(1, 6))), "x") for i in range(60)]
    rows += [(100, None, "x"), (101, "", "x"), (102, "\n\n", None), (103, "short\nshort", "x"), (None, pool[1] + "\nonly here, with no key", "x"), rows[5]]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    out = line_dedup.drop_repeated_lines(docs, min_chars=8)
    assert out.columns == docs.columns
    order = lambda x: (x[0] is None, x[0] or 0, x[1] or "")
    assert sorted(((r.doc_id, r.text) for r in out.collect()), key=order) == sorted(_plain(rows, 2, 8), key=order)


def test_job_counts_and_empty_table(spark, tmp_path):
    line = "the same notice stands at the end of every one of them"
    rows = [(i, f"text {i} of its own\n{line}", "x") for i in range(30)] + [(50, "w " * 50_000, "x")]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    out = {r.doc_id: r for r in line_dedup.document_lines_job(spark, str(tmp_path)).collect()}
    assert out[0].text == rows[0][1] and out[0].n_dropped_lines == 0 and out[50].text == rows[30][1]
    assert all(out[i].text == f"text {i} of its own" and out[i].n_dropped_lines == 1 for i in range(1, 30))
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_short_lines_go_only_as_exact_copies(spark):
    texts = ["All rights reserved.\nNotes\n1.", "All rights reserved.\nNotes\n1.", "All rights reserves.\nNotes\n2."]
    out = line_dedup.drop_repeated_lines(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: r.text for r in out} == {0: texts[0], 1: "Notes\n1.", 2: texts[2]}
