"""Personal data: patterns against plain regular expressions, the tagger against enumeration and held-out passages.

All addresses and numbers here are made up for the tests.
"""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from tablescope.llm import personal_data as P
from tablescope.llm.common import read
from tablescope.llm.tagger import Tagger


def luhn(digits):
    total = 0
    for k, d in enumerate(int(c) for c in reversed(digits)):
        total += sum(divmod(2 * d, 10)) if k % 2 else d
    return total % 10 == 0


def by_plain_patterns(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [(*m.span(), kind) for kind, (pattern, holds) in kinds.items() for m in re.finditer(pattern, text) if holds(m)]


def test_patterns_match_plain_regular_expressions(spark, small):
    rnd = random.Random(5)
    pieces = ["a@b.c", "@", ".", "x_y.z", "1.2.3.4", "300.1.1.1", "0000001.2.3.4", "7", "4111 1111 1111 1111", "-", " ", "+", "+1 (23) 456-7890", "é", "\n", "(", "a-b@c-d.e.f"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randint(0, 12))) for _ in range(20_000)]
    texts += ["".join(rnd.choice("+1234 -.()@a") for _ in range(40)) for _ in range(20_000)]
    texts += [r.text or "" for r in read(spark, small, "documents").collect()]
    for text in texts:
        assert P.plain_spans(text) == by_plain_patterns(text), text


def test_long_runs_take_linear_time():
    for text in ("a" * 2_000_000 + " 1@", "1" * 2_000_000, "1." * 1_000_000, "a@" * 1_000_000, "+1 " * 700_000, "+1" + " " * 2_000_000, "a@b.c " * 50_000):
        P.plain_spans(text)


def test_tag_probabilities_match_enumeration():
    tagger, rng = Tagger(3, 4), np.random.default_rng(1)
    moves = tagger.weights["moves"] = rng.standard_normal((3, 3))
    scores = rng.standard_normal((2, 5, 3)) * 2
    total, chance, expected = tagger.probabilities(scores)
    paths = list(itertools.product(range(3), repeat=5))
    steps = np.zeros((3, 3))
    for text in range(2):
        weight = np.array([sum(scores[text, t, p[t]] for t in range(5)) + sum(moves[a, b] for a, b in itertools.pairwise(p)) for p in paths])
        assert total[text] == pytest.approx(np.log(np.exp(weight).sum()))
        share = np.exp(weight - total[text])
        for t, tag in itertools.product(range(5), range(3)):
            assert chance[text, t, tag] == pytest.approx(sum(s for s, p in zip(share, paths, strict=True) if p[t] == tag))
        for s, p in zip(share, paths, strict=True):
            for a, b in itertools.pairwise(p):
                steps[a, b] += s
        assert tuple(tagger.decode(scores)[text]) == paths[int(weight.argmax())]
    assert np.allclose(steps, expected)


def test_gradient_matches_differences():
    tagger, rng = Tagger(3, 4), np.random.default_rng(0)
    codes, tags = rng.integers(0, 130, (3, 7)).astype(np.uint8), rng.integers(0, 3, (3, 7))
    weights = tagger.weights = {k: w.astype(float) for k, w in tagger.weights.items()}
    gradient = tagger.loss_and_gradient(codes, tags)[1]
    for name, w in weights.items():
        for _ in range(5):
            at = tuple(rng.integers(0, n) for n in w.shape)
            if name == "characters":
                at = (at[0], int(rng.choice(codes.ravel())), at[2])
            before, losses = w[at], []
            for step in (0.01, -0.01):
                w[at] = before + step
                losses.append(tagger.loss_and_gradient(codes, tags)[0])
            w[at] = before
            assert gradient[name][at] == pytest.approx((losses[0] - losses[1]) / 0.02, abs=2e-4)


def invented(seed, n):
    """Passages of invented words around invented personal data, or around other digits."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choice("aeioustrnlm") for _ in range(rnd.randint(2, 8)))
    number = lambda k: "".join(rnd.choice("0123456789") for _ in range(k))
    forms = [
        ("email", lambda: f"{word()}.{number(2)}@{word()}{number(1)}.{word()}.org"),
        ("ip", lambda: ".".join(str(rnd.randint(1, 255)) for _ in range(4))),
        ("phone", lambda: f"+{number(1)} ({number(3)}) {number(3)}-{number(4)}"),
        ("card", lambda: next(c for c in iter(lambda: number(16), None) if luhn(c))),
        (None, lambda: rnd.choice([number(3), f"{word()}{number(4)}", f"{number(2)}%", "".join(rnd.choice("0123456789abcdef") for _ in range(40)), f"in {number(4)}"])),
    ]
    out = []
    for k in range(n):
        kind, make = forms[k % 5]
        before, part, after = " ".join(word() for _ in range(rnd.randint(1, 7))) + " ", make(), " " + " ".join(word() for _ in range(8))
        out.append((before + part + after, [(len(before), len(before) + len(part), kind)] if kind else []))
    return out


@pytest.fixture(scope="module")
def tagger():
    return P.train(invented(1, 2000))


def test_held_out_passages_in_other_notations(tagger):
    choose, right, passages = random.Random(8), Counter(), []
    for text, spans in invented(2, 1000):
        for start, end, kind in spans:
            new = P.rewritten(text[start:end], kind, choose)
            text, spans = text[:start] + new + text[end:], [(start, start + len(new), kind)]
        passages.append((text, spans))
    for (_, spans), found in zip(passages, P.learned_spans([t for t, _ in passages], tagger), strict=True):
        right[spans[0][2] if spans else None] += spans == found
    assert all(right[k] >= 180 for k in P.PLAIN) and right[None] >= 198, right  # of 200 each


def test_tagger_reads_long_texts_whole(tagger):
    filler = "the rest of a long line without any marks in it " * 3
    text = "".join(f"{filler}call (017) 555-{k:04d} now, " for k in range(1000, 1400))
    found = P.find_spans([text], tagger)[0]
    numbers = {text[a:b] for a, b, kind in found if kind == "likely_phone"}
    assert len(numbers & {f"(017) 555-{k:04d}" for k in range(1000, 1400)}) >= 380


def test_reconciled_spans_are_the_best_disjoint_ones():
    rnd = random.Random(6)
    for _ in range(200):
        spans = []
        for _ in range(rnd.randint(0, 7)):
            start = rnd.randint(0, 12)
            spans.append((start, start + rnd.randint(1, 6), rnd.choice("ab"), rnd.choice([0.9, 0.95, 1.0])))
        disjoint = lambda some: all(a[1] <= b[0] for a, b in itertools.pairwise(sorted(some)))
        value = lambda some: sum((s[1] - s[0]) * s[3] for s in some)
        best = max((value(some) for n in range(len(spans) + 1) for some in itertools.combinations(spans, n) if disjoint(some)), default=0)
        got = P.reconciled(spans)
        assert disjoint(got)
        certainty = {s[:3]: max(x[3] for x in spans if x[:3] == s[:3]) for s in spans}
        assert sum((s[1] - s[0]) * certainty[s] for s in got) == pytest.approx(best)


def test_odd_documents(spark, tagger):
    rows = [(1, None), (None, ""), (2, "mail a.b@c.org or +1 (555) 010-9999"), (2, "mail a.b@c.org or +1 (555) 010-9999"), (3, "\U0001f600 x@y.zz"), (4, "9" * 300_000)]
    frame = spark.createDataFrame([(*r, "k") for r in rows], "doc_id long, text string, spans string")
    for used in (None, tagger):
        got = sorted(((r.doc_id or 0, [tuple(s) for s in r.spans if not s["kind"].startswith("likely_")]) for r in P.find_personal_data(frame, used).collect()))
        both = [(5, 14, "email"), (18, 35, "phone")]
        assert got == [(0, []), (1, []), (2, both), (2, both), (3, [(2, 8, "email")]), (4, [])]
    assert P.labelled_passages(frame.limit(0)) == [] and P.train([]) is None
    assert P.find_personal_data(frame.limit(0), tagger).count() == 0


def test_registered_result(spark, small):
    texts = {r.doc_id: r.text or "" for r in read(spark, small, "documents").collect()}
    for r in P.document_personal_data(spark, small).collect():
        spans = by_plain_patterns(texts[r.doc_id])
        joined = ",".join(f"{k}:{a}:{b}" for a, b, k in spans)
        assert r.base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and r.spans.startswith(joined)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[2] == k for s in spans) for k in P.PLAIN]
