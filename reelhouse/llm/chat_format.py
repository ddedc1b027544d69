"""Turning raw transcripts into chat turns with roles.

A transcript is a sequence of lines; who speaks is hidden.  A hidden Markov
model has two states per role, for the first line of a turn and for the lines
that follow.  What a line shows is its speaker marker, if any, its length and
whether it asks.  The model starts from common knowledge about markers and
fits itself to the corpus: tasks decode transcripts by Viterbi and count, the
counts give the next model.  The last model's roles are rendered as turns.

No text is lost: a line loses its marker only where it starts a turn of the
speaker whom the marker names.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)  # first lines of the roles' turns, then their other lines
FIT_ROUNDS = 3
# Words that mark a speaker, by role.
SPEAKERS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "customer", "client", "question", "q", "me", "student", "prompter"),
    "assistant": ("assistant", "ai", "bot", "agent", "answer", "a", "model", "support", "chatbot"),
}
ROLE_OF = {word: i for i, role in enumerate(ROLES) for word in SPEAKERS[role]}
MARKER = re.compile(r"^\s*[#*<\[(|]{0,4}\s*([^\W\d_][\w .'-]{0,24}?)\s*[|\])>*]{0,4}\s*(?::(?=[\s*]|$)|(?<=[|\])>*]))\s*[*]{0,2}\s*")
# Marker kinds: none, one per role, first and second unknown name, further names,
# and what looks like a marker but not like the others of its transcript ("Note:").
NONE, FIRST_NAME, ASIDE, MARKERS = 0, len(ROLES) + 1, len(ROLES) + 4, len(ROLES) + 5
LENGTHS = (1, 40, 120, 300)
SHAPES = 2 * (len(LENGTHS) + 1)


def first_model() -> list[np.ndarray]:
    """Pseudo-counts of starts, steps, markers and shapes before any transcript is seen."""
    n = len(ROLES)
    start = np.array([2.0, 4.0, 1.0] + [0.01] * n)
    step = np.full((STATES, STATES), 0.01)
    for role in range(n):
        for state in (role, role + n):
            step[state, role + n] = 4.0                      # the turn goes on
            step[state, [1, 2, 1][role]] += 2.0              # system and assistant give way to the user, who gets an answer
    marker = np.full((STATES, MARKERS), 0.02)
    marker[n:, NONE], marker[n:, ASIDE] = 10.0, 1.0
    for role in range(n):
        marker[role, NONE], marker[role, 1 + role] = 1.0, 8.0
    marker[1, FIRST_NAME], marker[2, FIRST_NAME + 1] = 3.0, 3.0
    return [start, step, marker, np.ones((STATES, SHAPES))]


def read_lines(text: str) -> tuple[list[str], list[int], np.ndarray, np.ndarray]:
    """The lines, where each one's speaker marker ends, its marker kind and its shape.

    A transcript marks each role by one word.  Another word for the same role,
    or a name beside marked users and assistants, is an aside.
    """
    lines = text.split("\n")
    found = [MARKER.match(line) for line in lines]
    words = [m[1].strip().lower() if m else "" for m in found]
    usual: dict[int, str] = {}
    for word in words:
        if word in ROLE_OF:
            usual.setdefault(ROLE_OF[word], word)
    ends, markers, shapes, names = [], [], [], {}
    for line, match, word in zip(lines, found, words):
        kind, end = NONE, 0
        if word in ROLE_OF:
            kind = 1 + ROLE_OF[word] if usual[ROLE_OF[word]] == word else ASIDE
        elif match and line[match.end(1):match.end()].strip() and len(word.split()) <= 2:
            kind = ASIDE if {1, 2} & usual.keys() else FIRST_NAME + min(2, names.setdefault(word, len(names)))
        if kind not in (NONE, ASIDE):
            end = match.end()
        ends.append(end)
        markers.append(kind)
        shapes.append(2 * int(np.searchsorted(LENGTHS, len(line[end:].strip()), side="right")) + line.rstrip().endswith("?"))
    return lines, ends, np.array(markers), np.array(shapes)


def decode(model: list[np.ndarray], markers: np.ndarray, shapes: np.ndarray) -> np.ndarray:
    """The most probable states of a transcript's lines."""
    start, step, marker, shape = (np.log(m / m.sum(axis=-1, keepdims=True)) for m in model)
    shown = marker[:, markers].T + shape[:, shapes].T
    best, back = start + shown[0], np.zeros((len(markers), STATES), np.int8)
    for i in range(1, len(markers)):
        ways = best[:, None] + step
        back[i] = ways.argmax(axis=0)
        best = ways.max(axis=0) + shown[i]
    states = np.empty(len(markers), int)
    states[-1] = best.argmax()
    for i in range(len(markers) - 1, 0, -1):
        states[i - 1] = back[i, states[i]]
    return states


def fit_speakers(transcripts: DataFrame, rounds: int = FIT_ROUNDS) -> list[np.ndarray]:
    """Fit the model to all transcripts; a task sends back one small table of counts."""
    prior = model = first_model()
    shapes = [m.shape for m in prior]
    for _ in range(rounds):
        def count(batches: Iterator[pa.RecordBatch], model=model) -> Iterator[pa.RecordBatch]:
            counts = [np.zeros(s) for s in shapes]
            for batch in batches:
                for text in batch.column("text").to_pylist():
                    _, _, shown, shape = read_lines(text or "")
                    states = decode(model, shown, shape)
                    counts[0][states[0]] += 1
                    np.add.at(counts[1], (states[:-1], states[1:]), 1)
                    np.add.at(counts[2], (states, shown), 1)
                    np.add.at(counts[3], (states, shape), 1)
            flat = np.concatenate([c.ravel() for c in counts])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])

        found = np.zeros(sum(int(np.prod(s)) for s in shapes))
        for row in transcripts.select("text").mapInArrow(count, "cell long, n double").groupBy("cell").sum("n").collect():
            found[row[0]] = row[1]
        parts = np.split(found, np.cumsum([int(np.prod(s)) for s in shapes])[:-1])
        model = [p + c.reshape(p.shape) for p, c in zip(prior, parts)]
    return model


def turns_of(model: list[np.ndarray], text: str | None) -> list[dict[str, str]]:
    """Role and text of each turn; text without words has no turns."""
    if not text or not text.strip():
        return []
    lines, ends, markers, shapes = read_lines(text)
    turns: list[tuple[int, list[str]]] = []
    for line, end, kind, state in zip(lines, ends, markers, decode(model, markers, shapes)):
        role = int(state) % len(ROLES)
        if state < len(ROLES) and (kind == 1 + role or kind >= FIRST_NAME):
            line = line[end:]
        if not turns or state < len(ROLES) or turns[-1][0] != role:
            turns.append((role, []))
        turns[-1][1].append(line)
    said = [(role, "\n".join(part).strip()) for role, part in turns]
    return [{"role": ROLES[role], "text": part} for role, part in said if part]


def format_transcripts(transcripts: DataFrame, model: list[np.ndarray] | None = None) -> DataFrame:
    """Parse transcripts into turns and render them in one form.

    Needs ``conv_id`` and ``text``; others are ignored.  Returns one row per input
    row: ``conv_id``, ``turns`` (role and text) and ``chat``, where each turn is a line
    ``<|role|>``, its text and a line ``<|end|>``.  Null and blank transcripts have
    no turns and an empty chat.
    """
    fitted = model or fit_speakers(transcripts)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            turns = [turns_of(fitted, t) for t in batch.column("text").to_pylist()]
            chats = ["".join(f"<|{t['role']}|>\n{t['text']}\n<|end|>\n" for t in found) for found in turns]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, kind), pa.array(chats, pa.string())], ["conv_id", "turns", "chat"])

    return transcripts.select("conv_id", "text").mapInArrow(parse, "conv_id long, turns array<struct<role:string,text:string>>, chat string")
