"""Canonical chat texts from conversations whose speakers are marked loosely or not at all.

A hidden Markov model reads a conversation line by line. Its states are the roles; a line
shows a speaker marker (its own, such as "Human:", or the role noted for its turn) and
features such as a question or a code fence. A turn with a noted role is one step that can
have no other role, whatever its lines look like. The Viterbi path gives every line its role,
and lines of one role in a row are rendered as one turn.
"""

from __future__ import annotations

import re
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


ROLES = ("system", "user", "assistant")
NAMES = {
    "system": 0, "instruction": 0, "instructions": 0, "developer": 0,
    "user": 1, "human": 1, "prompter": 1, "customer": 1, "question": 1, "q": 1, "me": 1, "student": 1,
    "assistant": 2, "ai": 2, "bot": 2, "chatbot": 2, "model": 2, "agent": 2, "answer": 2, "a": 2, "teacher": 2,
}
MARKER = re.compile(rf"^\s*(?:#+ *|\*\*|\[|<\|?)?({'|'.join(sorted(NAMES, key=len, reverse=True))})(?:\|?>|\]|\*\*)? *[:>](?:\*\*)?\s*", re.I)
TURN = "<|{role}|>\n{text}\n<|end|>\n"
PART_TURNS = 256

# Chances in the order of ROLES: who opens, who follows whom in a new turn, within a turn.
OPENS = np.log([0.15, 0.82, 0.03])
FOLLOWS = np.log([[0.02, 0.93, 0.05], [0.01, 0.09, 0.90], [0.01, 0.93, 0.06]])
STAYS = np.log([[0.98, 0.01, 0.01], [0.005, 0.985, 0.01], [0.005, 0.01, 0.985]])
# Who begins a part of a conversation, after each role and, last, after nobody.
BEGINS = np.vstack([FOLLOWS, OPENS])
NOBODY = len(ROLES)
# How often a line of each role shows a feature.
FEATURES = [
    (re.compile(r"\?\s*$"), (0.02, 0.35, 0.10)),
    (re.compile(r"^\s*(?:you are|act as|respond|always|never)\b", re.I), (0.50, 0.04, 0.02)),
    (re.compile(r"^\s*(?:```|[-*] |\d+[.)] )"), (0.10, 0.05, 0.25)),
    (re.compile(r"^\s*(?:sure|certainly|of course|here(?:'s| is| are)|i'm sorry|as an ai)\b", re.I), (0.01, 0.02, 0.20)),
    (re.compile(r".{200}"), (0.20, 0.15, 0.40)),
]
SHOWN = np.log([p for _, p in FEATURES])
HIDDEN = np.log(1 - np.exp(SHOWN))
CERTAIN, WRONG, RULED_OUT = log(0.98), log(0.01), -1e6


def role_number(name: str | None) -> int | None:
    return NAMES.get(re.sub(r"[^a-z]", "", name.lower())) if name else None


def best_path(first: np.ndarray, links: list[np.ndarray], last: int | None = None) -> list[int]:
    """The Viterbi path from the scores of the first step and of every way to the next; it ends in ``last`` if given."""
    best, back = first, []
    for link in links:
        ways = best[:, None] + link
        back.append(ways.argmax(0))
        best = ways.max(0)
    path = [int(best.argmax()) if last is None else last]
    for step in reversed(back):
        path.append(int(step[path[-1]]))
    return path[::-1]


def read_lines(turns: list[tuple[str | None, str]]) -> tuple[list[str], np.ndarray, list[np.ndarray]]:
    """Lines without their markers, the first one's score in each role, and the scores of every way to the next."""
    lines, scores, moves = [], [], []
    for name, text in turns:
        noted = role_number(name)
        # A noted role holds for the whole text: lines such as "Model: X200" or "Q: ..." are part of it.
        for n, line in enumerate(text.split("\n") if noted is None else [text]):
            found = MARKER.match(line) if noted is None else None
            marked = NAMES[found[1].lower()] if found else noted
            if found:
                line = line[found.end():]
            seen = np.array([bool(f.search(line)) for f, _ in FEATURES])
            score = np.where(seen[:, None], SHOWN, HIDDEN).sum(0)
            if marked is not None:
                wrong = WRONG if noted is None else RULED_OUT
                score = score + [CERTAIN if r == marked else wrong for r in range(len(ROLES))]
            lines.append(line)
            scores.append(score)
            moves.append(FOLLOWS if n == 0 or found else STAYS)
    return lines, scores[0] if scores else np.zeros(len(ROLES)), [m + s for m, s in zip(moves[1:], scores[1:])]


def recover_roles(turns: list[tuple[str | None, str]], before: int = NOBODY, last: int | None = None) -> list[tuple[int, str]]:
    """(role number, line without its marker) of all lines of the turns.

    For a part of a conversation, ``before`` is the role in front of it and ``last`` its last line's.
    """
    lines, first, links = read_lines(turns)
    return list(zip(best_path(BEGINS[before] + first, links, last), lines)) if lines else []


def part_scores(turns: list[tuple[str | None, str]]) -> np.ndarray:
    """Score of the best path through a part, for every role before it (or nobody) and every last one."""
    _, first, links = read_lines(turns)
    best = BEGINS + first
    for link in links:
        best = (best[:, :, None] + link).max(1)
    return best


def render(
    turns: list[tuple[str | None, str]], template: str = TURN, before: int = NOBODY, last: int | None = None,
) -> tuple[list[str], str]:
    """Roles of the turns in order, and their text in the template.

    Control signs of the template in the text are taken apart, so no text can pose as a turn.
    """
    roles: list[int] = []
    texts: list[list[str]] = []
    for role, line in recover_roles(turns, before, last):
        if not roles or roles[-1] != role:
            roles.append(role)
            texts.append([])
        texts[-1].append(line)
    kept = [(ROLES[r], "\n".join(t).strip().replace("<|", "< |")) for r, t in zip(roles, texts)]
    kept = [(r, t) for r, t in kept if t]
    return [r for r, _ in kept], "".join(template.format(role=r, text=t) for r, t in kept)


def format_conversations(
    conversations: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text",
    part_turns: int = PART_TURNS,
) -> DataFrame:
    """One canonical text per conversation: ``key``, part, n_turns, roles, text.

    A conversation is cut where the turn number passes a multiple of ``part_turns``, so long
    ones become several parts of bounded size. Roles are those of the uncut conversation: the
    parts' scores are chained first, which tells the roles at every cut. Turns go by number, those without one last;
    repeated rows count once; null texts are empty and empty turns are left out. A
    conversation without any text keeps a row with an empty one.
    """
    rows = conversations.select(
        F.col(f"`{key}`").alias("key"), F.col(f"`{turn}`").cast("long").alias("turn"),
        F.col(f"`{role}`").alias("role"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"),
    ).withColumn("part", F.floor(F.coalesce("turn", F.lit(0)) / part_turns).cast("long"))

    def in_order(turns: pa.Table) -> list[tuple[str, str]]:
        rows = {(r["turn"] is None, r["turn"] or 0, r["role"] or "", r["text"]) for r in turns.select(["turn", "role", "text"]).to_pylist()}
        return [(r[2], r[3]) for r in sorted(rows)]

    def score(turns: pa.Table) -> pa.Table:
        scores = pa.array([part_scores(in_order(turns)).ravel().tolist()], pa.list_(pa.float64()))
        return pa.table({"key": turns["key"].slice(0, 1), "part": turns["part"].slice(0, 1), "scores": scores})

    def chain(parts: pa.Table) -> pa.Table:
        parts = parts.sort_by("part")
        first, *rest = (np.reshape(s, BEGINS.shape) for s in parts["scores"].to_pylist())
        last = best_path(first[NOBODY], [s[:NOBODY] for s in rest])
        return pa.table({"key": parts["key"], "part": parts["part"], "before": pa.array([NOBODY, *last[:-1]], pa.int64()), "last": pa.array(last, pa.int64())})

    def run(turns: pa.Table, cut: pa.Table) -> pa.Table:
        ends = cut.select(["before", "last"]).to_pylist()
        roles, body = render(in_order(turns), **(ends[0] if ends else {}))
        return pa.table({
            "key": turns["key"].slice(0, 1), "part": turns["part"].slice(0, 1), "n_turns": pa.array([len(roles)], pa.int64()),
            "roles": pa.array([roles], pa.list_(pa.string())), "text": pa.array([body], pa.string()),
        })

    kind = rows.schema["key"].dataType.simpleString()
    long = rows.groupBy("key").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high").select(F.col("key").alias("long"))
    scores = rows.join(long, F.col("key").eqNullSafe(F.col("long")), "left_semi").groupBy("key", "part").applyInArrow(
        score, f"key {kind}, part long, scores array<double>")
    cuts = scores.groupBy("key").applyInArrow(chain, f"key {kind}, part long, before long, last long")
    return rows.groupBy("key", "part").cogroup(cuts.groupBy("key", "part")).applyInArrow(
        run, f"key {kind}, part long, n_turns long, roles array<string>, text string").withColumnRenamed("key", key)
