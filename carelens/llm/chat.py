"""Formatting conversations for training, with shared openings written once.

Conversations that begin with the same turns form a prefix tree.  Sorted by
their turns, they stand in the tree's depth-first order, so a task that reads
them in that order only keeps the path to the current turn: it writes the turns
that the path doesn't have yet.  A pack is a stretch of that order.  Each of its
segments (one turn) has the position it would have if its conversation stood
alone, and the intervals of the pack that it may attend to besides itself: its
ancestors.  Packs have a bounded length, so an opening that very many
conversations share is written once per pack, and no task holds a whole tree.

Positions, intervals and lengths count characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PACK_CHARS = 32_768
PACK_CONVERSATIONS = 512

SEGMENT = ("struct<start:int,length:int,position:int,parent:int,loss_start:int,loss_length:int,"
           "attends:array<struct<start:int,end:int>>>")


@dataclass(frozen=True)
class Template:
    """How a turn is marked, which roles are learned from, and which strings a text may not contain as they are.

    A control string inside a text gets a backslash behind its first character
    (one more if it has some there already), which reading takes away again.
    """

    turn_start: str = "<|turn|>"
    turn_end: str = "<|end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    other_controls: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>", "<|startoftext|>")
    patterns: tuple[re.Pattern, re.Pattern] = field(init=False, compare=False)

    def __post_init__(self):
        controls = sorted({self.turn_start, self.turn_end, *self.other_controls}, key=len, reverse=True)
        some = "|".join(f"(?<={re.escape(c[0])})%s{re.escape(c[1:])}" for c in controls)
        object.__setattr__(self, "patterns", (re.compile(some.replace("%s", r"\\*")), re.compile(some.replace("%s", r"\\+"))))

    def escape(self, text: str) -> str:
        return self.patterns[0].sub(lambda m: "\\" + m[0], text)

    def unescape(self, text: str) -> str:
        return self.patterns[1].sub(lambda m: m[0][1:], text)

    def turn(self, role: str, text: str) -> tuple[str, int, int]:
        """The marked turn, and where the text to learn from starts in it and how long it is."""
        head = self.turn_start + self.escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"
        body = self.escape(text)
        return head + body + self.turn_end, len(head), len(body) if role in self.learned_roles else 0

    def read(self, segment: str) -> tuple[str, str]:
        """Role and text of a marked turn."""
        role, text = segment[len(self.turn_start):len(segment) - len(self.turn_end)].split("\n", 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))
        return role, self.unescape(text)


DEFAULT_TEMPLATE = Template()


class _Pack:
    """The text, segments and conversations of one pack, and the path to its last turn."""

    def __init__(self):
        self.parts, self.segments, self.conversations = [], [], []
        self.length, self.path = 0, []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many of the turns the path begins with."""
        k = 0
        while k < min(len(turns), len(self.path)) and self.path[k][0] == turns[k]:
            k += 1
        return k

    def add(self, conversation, turns: list[tuple[str, str]], marked: list[tuple[str, int, int]]) -> None:
        k = self.shared(turns)
        del self.path[k:]
        for turn, (text, loss_start, loss_length) in zip(turns[k:], marked[k:]):
            above = [self.segments[i] for _, i in self.path]
            attends: list[dict] = []
            for s in above:
                if attends and attends[-1]["end"] == s["start"]:
                    attends[-1]["end"] = s["start"] + s["length"]
                else:
                    attends.append({"start": s["start"], "end": s["start"] + s["length"]})
            self.segments.append({
                "start": self.length, "length": len(text), "position": sum(s["length"] for s in above),
                "parent": self.path[-1][1] if self.path else -1, "loss_start": loss_start, "loss_length": loss_length,
                "attends": attends})
            self.path.append((turn, len(self.segments) - 1))
            self.parts.append(text)
            self.length += len(text)
        self.conversations.append({"conversation": conversation, "last": self.path[-1][1]})

    def row(self) -> pd.DataFrame:
        return pd.DataFrame({"text": ["".join(self.parts)], "segments": [self.segments], "conversations": [self.conversations]})


def pack_conversations(df: DataFrame, template: Template = DEFAULT_TEMPLATE, conversation: str = "conv_id", turn: str = "turn",
                       role: str = "role", text: str = "text") -> DataFrame:
    """One row per pack: ``text``, ``segments`` in depth-first order, and ``conversations`` with their last segment.

    ``df`` has one row per turn.  Rows of a conversation are ordered by ``turn``,
    ties by role and text, and a repeated row is a turn of its own.  A null role
    or text counts as empty.  Rows without a conversation id are one conversation.
    """
    kind = df.schema[conversation].dataType.simpleString()
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    turns = F.array_sort(F.collect_list(F.struct(F.col(turn).alias("turn"), value(role).alias("role"), value(text).alias("text"))))
    rows = (df.groupBy(F.col(conversation).alias("conversation")).agg(turns.alias("turns"))
            .select("conversation", F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"])).alias("path"),
                    F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts")))
    ordered = rows.repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = _Pack()
        for frame in frames:
            for one, roles, texts in zip(frame["conversation"].astype(object), frame["roles"], frame["texts"]):
                turns = list(zip(roles, texts))
                marked = [template.turn(*t) for t in turns]
                new = sum(len(m[0]) for m in marked[current.shared(turns):])
                if current.conversations and (current.length + new > PACK_CHARS or len(current.conversations) >= PACK_CONVERSATIONS):
                    yield current.row()
                    current = _Pack()
                current.add(None if pd.isna(one) else one, turns, marked)
        if current.conversations:
            yield current.row()

    return ordered.mapInPandas(pack, f"text string, segments array<{SEGMENT}>, "
                                     f"conversations array<struct<conversation:{kind},last:int>>")


def read_packs(packs: DataFrame, template: Template = DEFAULT_TEMPLATE) -> DataFrame:
    """The conversations that packs hold, read from their text alone: one row each with its turns in order.

    ``turns`` has role, text and ``learned``, the text under the loss mask (null
    if the turn has none); ``formatted_chars`` is the conversation's length with marks.
    """
    kind = packs.schema["conversations"].dataType.elementType["conversation"].dataType.simpleString()

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for text, segments, conversations in zip(frame["text"], frame["segments"], frame["conversations"]):
                turns = []
                for s in segments:
                    marked = text[s["start"]:s["start"] + s["length"]]
                    role, body = template.read(marked)
                    learned = template.unescape(marked[s["loss_start"]:s["loss_start"] + s["loss_length"]])
                    turns.append({"role": role, "text": body, "learned": learned if role in template.learned_roles else None})
                rows = []
                for c in conversations:
                    own, at = [], c["last"]
                    while at >= 0:
                        own.append(at)
                        at = segments[at]["parent"]
                    last = segments[c["last"]]
                    rows.append((c["conversation"], [turns[i] for i in reversed(own)], last["position"] + last["length"]))
                yield pd.DataFrame(rows, columns=["conversation", "turns", "formatted_chars"]).astype({"conversation": object})

    return packs.mapInPandas(read, f"conversation {kind}, turns array<struct<role:string,text:string,learned:string>>, formatted_chars long")


def formatting_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations, read them back and return counts and digests to compare runs by."""
    read = read_packs(pack_conversations(conversations.select("conv_id", "turn", "role", "text")))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("turns.learned", "")
    return read.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"), F.sha2(learned, 256).alias("loss_sha256"), "formatted_chars")
