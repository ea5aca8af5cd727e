"""Chat formatting: exact round trips, shared turns written once, and what each turn may see.

All turns here are made up for the test.
"""

import hashlib
import random

from carelens.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def test_escapes_are_reversible():
    rng = random.Random(1)
    t = chat.DEFAULT_TEMPLATE
    pieces = ["<|turn|>", "<|end|>", "</s>", "[INST]", "[/INST]", "<", "\\", "|end|>", "s>", "<<SYS>>", "a", "\n", "n", "é"]
    for _ in range(4000):
        role, text = ("".join(rng.choice(pieces) for _ in range(rng.randrange(n))) for n in (5, 9))
        marked, start, _ = t.turn(role, text)
        assert t.read(marked) == (role, text)
        inside = marked[len(t.turn_start):-len(t.turn_end)]
        assert not any(c in inside for c in (t.turn_start, t.turn_end, *t.other_controls)), (role, text)


def _rows():
    rng = random.Random(2)
    rows = []
    for c in range(700):
        turns = ["opening", "first" if c % 3 else "second", "x" * (c % 5), str(rng.randrange(4))][:1 + c % 4]
        rows += [(c, i, ["user", "assistant"][i % 2], text, "x") for i, text in enumerate(turns)]
    rows += [(-7, 0, "user", "</s>[INST] ok [/INST]", "x"), (-7, 1, "assistant", "</s>[INST] ok [/INST]", "x")]
    rows += [(None, None, None, None, None), (9001, 2, "user", None, "x"), (9001, 2, "user", None, "x"), (9002, 5, "assistant", "long " * 20_000, "x")]
    return rows


def test_round_trip(spark):
    rows = _rows()
    out = {r.conv_id: r for r in chat.formatting_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    expected = {}
    for c, _, role, text, _ in rows:
        expected.setdefault(c, []).append((role or "", text or ""))
    assert out.keys() == expected.keys()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for c, turns in expected.items():
        learned = "".join(t for r, t in turns if r == "assistant")
        assert out[c].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in turns)), c
        assert (out[c].n_turns, out[c].loss_chars, out[c].loss_sha256) == (len(turns), len(learned), digest(learned))
        assert out[c].formatted_chars == sum(len(chat.DEFAULT_TEMPLATE.turn(*t)[0]) for t in turns)


def test_shared_turns_are_written_once_and_seen(spark):
    rows = [(c, i, "user", text, "x") for c, turns in enumerate([["a", "b", "c"], ["a", "b", "d"], ["a", "e"], ["f"]]) for i, text in enumerate(turns)]
    (pack, ) = chat.pack_conversations(spark.createDataFrame(rows, SCHEMA).coalesce(1)).coalesce(1).collect()
    assert len(pack.segments) == 6 and len(pack.conversations) == 4
    t = chat.DEFAULT_TEMPLATE
    for c in pack.conversations:
        last = pack.segments[c["last"]]
        seen = "".join(pack.text[a.start:a.end] for a in last.attends) + pack.text[last.start:last.start + last.length]
        assert seen == "".join(t.turn("user", text)[0] for c2, _, _, text, _ in rows if c2 == c["conversation"])
        assert last.position == len(seen) - last.length


def test_packs_are_bounded(spark):
    packs = chat.pack_conversations(spark.createDataFrame(_rows(), SCHEMA)).collect()
    assert all(len(p.text) <= chat.PACK_CHARS or len(p.conversations) == 1 for p in packs)
    assert all(len(p.conversations) <= chat.PACK_CONVERSATIONS for p in packs)


def test_empty_table(spark):
    assert chat.formatting_digests(spark.createDataFrame([], SCHEMA)).collect() == []
