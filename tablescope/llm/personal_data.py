"""Personal data in texts: plain patterns, and a tagger for what they miss.

Patterns find e-mail and IP addresses, card numbers and international phone numbers. What they
find in the corpus also labels the passages that a character-level bidirectional LSTM with CRF
transitions learns from. In training the labelled parts are rewritten in other notations (phone
numbers without a plus, cards grouped by dots, defanged addresses), so the tagger recognises
data that the patterns can't. It reads texts in overlapping windows; the spans found in all
windows of a text are reconciled by taking the disjoint ones of the highest total certainty.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablescope.llm.common import read
from tablescope.llm.tagger import BEYOND, Tagger, character_codes
from tablescope.llm.tokens import small_groups

PLAIN = ("email", "ip", "card", "phone")
KINDS = (*PLAIN, *(f"likely_{k}" for k in PLAIN))
Span = tuple[int, int, str]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Everything looked for holds one of these, so text without them needs no second look.
MARKS = "[0-9@]"

WIDTH, STEP = 96, 64  # characters of a window, and from one window's start to the next
CERTAIN = 0.9  # least probability of every character of a span
PASSAGES = 1000  # learned from for each kind, and as many without personal data
ROUNDS, BATCH = 600, 32


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    at = text.find("@")
    while at >= 0:
        before = text[last:at]
        start = last + len(before.rstrip(_LOCAL))
        m = _DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
            last = m.end()
        else:
            last = at + 1
        at = text.find("@", last)


def _passes_luhn(digits: str) -> bool:
    doubled = "0246813579"
    return (sum(map(int, digits[-1::-2])) + sum(int(doubled[int(d)]) for d in digits[-2::-2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def plain_spans(text: str) -> list[Span]:
    """What the patterns find: (start, end, kind) in code points, by kind and start."""
    found = [(*s, "email") for s in _emails(text)]
    small = lambda part: len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256
    found += [(*m.span(), "ip") for m in _IP.finditer(text) if all(map(small, m.groups()))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _digits(m[0])
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((*m.span(), "card"))
    return found + [(*m.span(), "phone") for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]


def rewritten(part: str, kind: str, choose: random.Random) -> str:
    """Personal data of the same kind with other digits and letters, as is or in a notation that patterns miss."""
    part = "".join(choose.choice("0123456789") if c in "0123456789" else choose.choice("abcdefghijklmnopqrstuvwxyz") if c.islower() else c for c in part)
    style = choose.randrange(4)
    if kind == "email":
        return [part, part, part.replace("@", " @ "), part.replace(".", "[.]")][style]
    if kind == "ip":
        part = ".".join(str(choose.randrange(256)) for _ in range(4))
        return [part, part, part.replace(".", "[.]"), part.replace(".", " . ")][style]
    if kind == "card":
        digits = _digits(part)
        return [part, part, *(mark.join(digits[k : k + 4] for k in range(0, len(digits), 4)) for mark in "./")][style]
    national = part[1:].split(" ", 1)[-1]
    return [part, part, national, "-".join(re.findall("[0-9]+", part))][style]


def labelled_passages(docs: DataFrame, most: int = PASSAGES) -> list[tuple[str, list[Span]]]:
    """Passages of one window's width around personal data that the patterns find, and around other digits.

    At most ``most`` for each kind, and as many without any, drawn by a hash from all texts.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                spans, end = sorted(plain_spans(text)), 0
                marks = [(m.start(), m.end(), "none") for m in re.finditer(MARKS + r"\S*", text)]
                for start, stop, kind in sorted(spans + marks):
                    if start >= end:
                        first = max(0, start - (start * 7919) % (WIDTH // 2))
                        end = first + WIDTH
                        inside = [(max(a, first) - first, min(b, end) - first, k) for a, b, k in spans if a < end and b > first]
                        kind = inside[0][2] if inside else "none"
                        rows.append((kind, text[first:end], [f"{a}:{b}:{k}" for a, b, k in inside]))
            kinds = (pa.string(), pa.string(), pa.list_(pa.string()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True) if rows else ([], [], []), kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["kind", "passage", "spans"])

    found = docs.select("text").where(F.col("text").rlike(MARKS)).mapInArrow(cut, "kind string, passage string, spans array<string>")
    rank = F.row_number().over(Window.partitionBy("kind").orderBy(F.xxhash64("passage"), "passage"))
    rows = found.withColumn("rank", rank).where(F.col("rank") <= most).orderBy("kind", "rank").collect()
    split = lambda s: (int(s.split(":")[0]), int(s.split(":")[1]), s.split(":")[2])
    return [(r["passage"], [split(s) for s in r["spans"]]) for r in rows]


def example(passage: str, spans: list[Span], choose: random.Random) -> tuple[np.ndarray, np.ndarray]:
    """Codes and tags of a passage whose personal data are rewritten, cut or filled up to a window's width."""
    parts, tags, at = [], [], 0
    for start, end, kind in sorted(spans):
        if start < at:  # part of another kind of span
            continue
        new = rewritten(passage[start:end], kind, choose)
        parts += [passage[at:start], new]
        tags += [0] * (start - at) + [PLAIN.index(kind) + 1] * len(new)
        at = end
    parts.append(passage[at:])
    text = "".join(parts)
    tags += [0] * (len(text) - len(tags))
    first = choose.randrange(max(1, len(text) - WIDTH + 1))
    codes, labels = np.full(WIDTH, BEYOND, np.uint8), np.zeros(WIDTH, np.int64)
    own = character_codes(text[first : first + WIDTH])
    codes[: len(own)], labels[: len(own)] = own, tags[first : first + WIDTH]
    return codes, labels


def train(passages: list[tuple[str, list[Span]]], rounds: int = ROUNDS, seed: int = 3) -> Tagger | None:
    """A tagger of the four kinds; None if no passage holds personal data."""
    choose = random.Random(seed)
    private, other = [p for p in passages if p[1]], [p for p in passages if not p[1]]
    if not private:
        return None

    def batches():
        for _ in range(rounds):
            picked = [choose.choice(private if k % 2 or not other else other) for k in range(BATCH)]
            codes, tags = zip(*(example(*p, choose) for p in picked), strict=True)
            yield np.stack(codes), np.stack(tags)

    tagger = Tagger(len(PLAIN) + 1)
    tagger.learn(batches())
    return tagger


def reconciled(spans: list[tuple[int, int, str, float]]) -> list[Span]:
    """Of spans with a certainty each, the disjoint ones whose certainties, times their lengths, add up to most."""
    spans = sorted(set(spans), key=lambda s: s[1])
    ends, best, taken = [s[1] for s in spans], [0.0], []
    for k, (start, end, _, certain) in enumerate(spans):
        before = bisect_right(ends, start, 0, k)
        own = best[before] + certain * (end - start)
        taken.append(before if own > best[-1] else None)
        best.append(max(own, best[-1]))
    out, k = [], len(spans)
    while k:
        if taken[k - 1] is None:
            k -= 1
        else:
            out.append(spans[k - 1][:3])
            k = taken[k - 1]
    return out[::-1]


def learned_spans(texts: list[str], tagger: Tagger, most_windows: int = 2048) -> list[list[Span]]:
    """What the tagger finds in each text, as (start, end, kind) in text order."""
    codes = [character_codes(t) for t in texts]
    marked = np.zeros(256, bool)
    marked[[*range(48, 58), 64]] = True
    places = []
    for k, own in enumerate(codes):
        marks = np.flatnonzero(marked[own])
        near = np.concatenate([marks // STEP - back for back in range(-(-WIDTH // STEP))])
        near = np.unique(near[(near >= 0) & (near * STEP + WIDTH > np.concatenate([marks] * (-(-WIDTH // STEP))))])
        places += [(k, n * STEP) for n in near.tolist()]
    found: list[list[tuple[int, int, str, float]]] = [[] for _ in texts]
    for first in range(0, len(places), most_windows):
        part = places[first : first + most_windows]
        windows = np.full((len(part), WIDTH), BEYOND, np.uint8)
        for row, (k, start) in enumerate(part):
            own = codes[k][start : start + WIDTH]
            windows[row, : len(own)] = own
        scores = tagger.scores(windows)
        tags = tagger.decode(scores)
        rows = np.flatnonzero(tags.any(axis=1))
        chance = tagger.probabilities(scores[rows])[1] if len(rows) else ()
        for row, chances in zip(rows.tolist(), chances_of(chance, tags[rows]), strict=True):
            k, start = part[row]
            edges = np.flatnonzero(np.diff(tags[row], prepend=-1, append=-1))
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                cut = (a == 0 and start > 0) or (b == WIDTH and start + WIDTH < len(codes[k]))  # whole in a neighbour
                if tags[row, a] and not cut and chances[a:b].min() >= CERTAIN and marked[windows[row, a:b]].any():
                    found[k].append((start + a, start + b, PLAIN[tags[row, a] - 1], round(float(chances[a:b].min()), 6)))
    return [reconciled(f) for f in found]


def chances_of(chance, tags: np.ndarray) -> np.ndarray:
    """The probability of each decoded tag."""
    return np.take_along_axis(np.asarray(chance), tags[:, :, None], 2)[:, :, 0] if len(tags) else np.zeros((0, WIDTH))


def find_spans(texts: list[str], tagger: Tagger | None) -> list[list[Span]]:
    """All personal data of each text, by kind in the order of ``KINDS``, then by start.

    Spans of the tagger that touch one of the patterns' are left out; the others are ``likely_``.
    """
    found = [plain_spans(t) for t in texts]
    if tagger:
        for own, learned in zip(found, learned_spans(texts, tagger), strict=True):
            taken = sorted(own)
            reach, ends = 0, []
            for _, end, _ in taken:
                reach = max(reach, end)
                ends.append(reach)
            starts = [s[0] for s in taken]
            for start, end, kind in learned:
                before = bisect_right(starts, end - 1)
                if not before or ends[before - 1] <= start:
                    own.append((start, end, f"likely_{kind}"))
    return found


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """One row per document: doc_id and ``spans``, an array of (start, end, kind) in code points.

    Null and empty texts have no spans, repeated rows are searched each by itself, and without a
    tagger only the patterns search. Texts without a digit or an @ never leave the JVM.
    """
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_groups(batches, "text"):
            spans = find_spans([t or "" for t in batch.column("text").to_pylist()], tagger)
            rows = [[dict(zip(("start", "end", "kind"), s, strict=True)) for s in own] for own in spans]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(span))], names=["doc_id", "spans"])

    schema = "doc_id long, spans array<struct<start: long, end: long, kind: string>>"
    text = F.when(F.col("text").rlike(MARKS), F.col("text")).alias("text")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text).mapInArrow(search, schema)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of what the patterns find, a digest of its places, and all spans."""
    docs = read(spark, folder, "documents")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    plain = F.filter("spans", lambda s: s["kind"].isin(*PLAIN))
    return find_personal_data(docs, train(labelled_passages(docs))).select(
        "doc_id", *map(number, PLAIN), F.sha2(joined(plain).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )
