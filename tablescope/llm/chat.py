"""Chat records of many layouts brought into one training format.

The nested field paths of a record, hashed, are its schema fingerprint. It selects a
declarative mapping that says where the turns, their roles and their texts lie. Turns are
then written with control strings around them; control strings inside a text are broken by an
invisible character, which reading back removes again.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

START, END = "<|im_start|>", "<|im_end|>"
JOINER = "\u2060"  # word joiner: invisible, and of no width
_CONTROL = r"(?=\|im_start\|>|\|im_end\|>|/?s>|/?INST\]|\|endoftext\|>)"
_ESCAPE = re.compile(rf"([<\[]{JOINER}*){_CONTROL}")
_UNESCAPE = re.compile(rf"([<\[]{JOINER}*){JOINER}{_CONTROL}")
_TURN = re.compile(rf"{re.escape(START)}(.*?)\n(.*?){re.escape(END)}\n", re.DOTALL)


def field_paths(value, path: str = "") -> set[str]:
    """Paths of all leaves of a parsed JSON value; the members of a list share one path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}") for k, v in value.items()))
    if isinstance(value, list):
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()[:16]


# Layouts by their field paths: a list of turns with its role and text fields, or single
# fields that each hold the text of one role.
LAYOUTS = {
    fingerprint({".messages[].role", ".messages[].content"}): ("messages", "role", "content"),
    fingerprint({".conversations[].from", ".conversations[].value"}): ("conversations", "from", "value"),
    fingerprint({".prompt", ".response"}): (("prompt", "user"), ("response", "assistant")),
    fingerprint({".prompt", ".completion"}): (("prompt", "user"), ("completion", "assistant")),
    fingerprint({".instruction", ".output"}): (("instruction", "user"), ("output", "assistant")),
    fingerprint({".instruction", ".input", ".output"}): (("instruction", "system"), ("input", "user"), ("output", "assistant")),
}
ROLES = {"human": "user", "gpt": "assistant"}


def canonical_turns(record: str | None) -> list[tuple[str, str]] | None:
    """(role, text) of each turn; None if the record is no JSON or its layout is unknown."""
    try:
        value = json.loads(record or "")
    except ValueError:
        return None
    layout = LAYOUTS.get(fingerprint(field_paths(value)))
    if layout is None:
        return None
    if isinstance(layout[0], str):
        turns, role, text = layout
        return [(ROLES.get(t.get(role), t.get(role)) or "", t.get(text) or "") for t in value[turns]]
    return [(role, value[field] or "") for field, role in layout]


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """The formatted text, and the spans in it (code points) that a model is trained to write."""
    out, at, loss = [], 0, []
    for role, text in turns:
        head = START + _ESCAPE.sub(rf"\1{JOINER}", role.replace("\n", " ")) + "\n"
        body = _ESCAPE.sub(rf"\1{JOINER}", text)
        if role == "assistant":
            loss.append([at + len(head), at + len(head) + len(body)])
        out += [head, body, END + "\n"]
        at += len(head) + len(body) + len(END) + 1
    return "".join(out), loss


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def format_chats(records: DataFrame) -> DataFrame:
    """Format (conv_id, record), a JSON text each: conv_id, formatted, loss (array of spans).

    Null roles and texts are empty ones, line breaks in a role become blanks, and a repeated row
    is formatted again. Records of unknown layout are returned with null columns, so they can be
    counted and given a mapping.
    """

    def convert(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            turns = [canonical_turns(r) for r in part["record"]]
            done = [(None, None) if t is None else format_turns(t) for t in turns]
            yield pd.DataFrame({"conv_id": part["conv_id"], "formatted": [d[0] for d in done], "loss": [d[1] for d in done]})

    return records.select("conv_id", "record").mapInPandas(convert, "conv_id long, formatted string, loss array<array<long>>")


def digest_chats(chats: DataFrame) -> DataFrame:
    """Read formatted chats back: counts and digests of their turns and of the text under the loss mask."""
    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def digest(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for conv_id, formatted, loss in part.itertuples(index=False):
                turns = read_turns(formatted)
                learned = "".join(unescape(formatted[a:b]) for a, b in loss)
                rows.append((conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(formatted)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return chats.where("formatted IS NOT NULL").mapInPandas(digest, schema)
