"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import base64
import hashlib
import json
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablescope.llm import chat, common, exact_dedup, language_id, mixing, near_dedup, packing, quality, secrets, token_counts, toxicity
from tablescope.llm.common import read
from tablescope.llm.tokens import token_pieces, tokenizer_file, word_encoder
from tablescope.session import path_join, shared_dir
from tests.oracle import assert_same, duckdb_for

DOCS = "doc_id long, text string, lang string, source string, n_chars long, kept string, size string, component_id string"


def made_up(seed=0, n=120):
    """Texts of invented words: copies, near copies, one very long text, empty and null ones, nulls elsewhere."""
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("abcdeostn") for _ in range(rnd.randint(1, 8))) for _ in range(400)]
    rows = []
    for i in range(n):
        text = " ".join(rnd.choice(words) for _ in range(rnd.choice([3, 60, 90, 300])))
        if rows and i % 5 == 0:
            text = rows[rnd.randrange(len(rows))][1] or ""
        if i % 10 == 3 and rows:
            text = (rows[-1][1] or "").upper() + " tail"
        rows.append((i * 3, text, rnd.choice(["en", "fr", None]), rnd.choice(["a", "b", None]), None, "x", "y", "z"))
    rows += [(1000, None, "en", "a", 1, "x", "y", "z"), (1001, "", None, None, None, None, None, None), (1002, " \n\t", "en", "b", 0, "", "", "")]
    return [*rows, (1003, "word " * 30_000, "en", "a", 1, "x", "y", "z")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates_match_sql(spark, small, data_dir):
    for folder in (small, os.path.join(data_dir, "odd")):
        assert_same(exact_dedup.exact_duplicates(spark, folder), duckdb_for(folder), exact_dedup.DUPLICATES_SQL)


def test_exact_duplicates_of_odd_rows(spark, docs, empty):
    assert exact_dedup.duplicate_groups(empty).count() == 0
    rows = spark.createDataFrame([(2, "a  b"), (1, "a\nb"), (1, "a\nb"), (None, "a b"), (None, None), (5, "")], "doc_id long, text string")
    got = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_groups(rows).collect()}
    assert got == {(2, 1, 4, False), (1, 1, 4, True), (None, 1, 4, False), (None, 5, 2, False), (5, 5, 2, True)}
    assert exact_dedup.drop_duplicates(docs).columns == docs.columns


def test_quality_statistics_match_sql(spark, small):
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert_same(quality.quality_verdicts(spark, small).select(names), duckdb_for(small), quality.TEXT_STATISTICS_SQL)


def test_quality_rejects_outliers_and_keeps_ordinary_texts(spark, empty):
    rnd = random.Random(1)
    text = lambda mark: " ".join("".join(rnd.choice("aeioustrn") for _ in range(rnd.randint(2, 8))) + mark for _ in range(80))
    rows = [(i, text("#$%" if i % 25 == 0 else ""), None, "s") for i in range(200)]
    got = {r.doc_id: r.kept for r in quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()}
    assert got == {i: i % 25 != 0 for i in range(200)}
    assert quality.judge(empty).count() == 0


def test_mix_numbers_sources_in_the_same_order_in_every_process():
    sizes = {None: 40, **{f"source {i:02}": 10 + i * i for i in reversed(range(30))}}
    targets = mixing.source_targets(sizes)
    assert list(targets) == [*sorted(s for s in sizes if s), None]
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(targets[s] <= 2 * n for s, n in sizes.items())


def test_quality_quantiles_do_not_depend_on_the_order_of_rows(spark):
    rnd = random.Random(5)
    rows = [("a" if i % 4 else "b", rnd.choice([0.0, rnd.expovariate(0.1)])) for i in range(4000)] + [("c", 7.5)]
    found = []
    for parts in (1, 7):
        df = spark.createDataFrame(rows, "pool string, x double").repartition(parts)
        found.append({r.pool: r.q for r in quality._quantiles(df, {"q": F.col("x")}, 0.75).collect()})
        rows.reverse()
    assert found[0] == found[1] and found[0]["c"] == 7.5
    for pool in "ab":
        exact = np.quantile([x for p, x in rows if p == pool], 0.75, method="inverted_cdf")
        assert exact <= found[0][pool] <= exact * 1.003


def test_quality_rejects_repeated_lines_and_repeated_words_alone(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("aeioustrn") for _ in range(rnd.randint(3, 7)))
    clean = lambda: "\n".join(" ".join(word() for _ in range(6)) for _ in range(30))

    def lines():  # 60 short lines, ten times each in varying order
        some = [word() + word() for _ in range(60)] * 10
        return "\n".join(rnd.sample(some, len(some)))

    def words():  # just under half of the words in repeated passages, on lines of their own
        passage = [word() for _ in range(44)]
        return " ".join([*passage, *(word() for _ in range(100)), *passage])

    def some():  # ordinary texts may repeat a few lines
        text = clean().split("\n")
        return "\n".join(text + text[:3])

    kinds = {0: lines, 1: words, 2: some}
    rows = [(i, kinds.get(i % 40, clean)(), "en", "s") for i in range(240)]
    got = quality.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if not r.kept} == {i for i in range(240) if i % 40 in (0, 1)}


def components_by_brute_force(rows, percent=85):
    sets = {}
    for i, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {(i, len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("most_texts", [2000, 4])
def test_near_duplicates_match_brute_force(docs, empty, monkeypatch, most_texts):
    monkeypatch.setattr(near_dedup, "MOST_TEXTS", most_texts)  # small nodes also branch, and end in blocks
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_groups(docs, depth=2).collect()}
    assert got == components_by_brute_force(made_up())
    assert near_dedup.near_groups(empty).count() == 0


def test_rows_without_or_with_repeated_ids_are_documents_of_their_own(spark):
    rnd = random.Random(4)
    text = lambda n: " ".join("".join(rnd.choice("aeioustrn") for _ in range(6)) for _ in range(n))
    long, other, twice = text(300), text(200), text(250)
    schema = "doc_id long, text string, lang string, source string"
    good = [(None, long, "en", "s"), (None, other, "en", "s"), (7, twice, "en", "s"), (7, text(220), "en", "s")]
    kept = lambda frame: sorted(r.text for r in frame.collect())
    texts = sorted(r[1] for r in good)

    bad = [(None, "few words", "en", "s"), (7, "", "en", "s")]
    assert kept(quality.keep_good(spark.createDataFrame(good + bad, schema))) == texts
    copies = [(None, long, "en", "s"), (None, long, "en", "t"), (7, twice, "en", "s"), (None, twice, "en", "s"), (8, twice, "en", "s")]
    assert kept(exact_dedup.drop_duplicates(spark.createDataFrame(good + copies, schema))) == texts
    near = [(None, f"{twice} end", "en", "s"), (9, f"{twice} tail", "en", "s")]
    assert kept(near_dedup.drop_near_duplicates(spark.createDataFrame(good + near, schema))) == texts
    mixed = kept(mixing.mixed_documents(spark.createDataFrame([*good, (None, "", "en", "s")], schema)))
    words = sum(len(t.split()) for t in texts)
    assert abs(sum(len(t.split()) for t in mixed) - 1.5 * words) <= 128 and max(len(t.split()) for t in mixed) > 220


def test_similar_pairs_survive_branching(spark):
    members = spark.range(200).selectExpr("id AS node", "id AS doc_id", "1L AS n_shingles")
    texts = spark.range(200).selectExpr("id AS doc_id", f"cast(repeat('a', {near_dedup.SKETCH}) AS binary) AS sketch")
    assert near_dedup._branch(members, texts).groupBy("doc_id").count().where("count <> 2").isEmpty()
    for percent in (80, 85):
        assert near_dedup.miss_rate(percent, near_dedup.tree_count(percent, 6), 6) <= 1e-5


def test_large_families_match_brute_force(spark, monkeypatch):
    """Two families of near copies and texts at their edges, in nodes of at most 12 texts."""
    monkeypatch.setattr(near_dedup, "MOST_TEXTS", 12)
    rnd = random.Random(4)
    word = lambda: "".join(rnd.choice("abcdeostn") for _ in range(6))
    rows = []
    for start in ([word() for _ in range(90)], [word() for _ in range(60)]):
        for k in range(25):
            words, edge = list(start), k % 5 == 0
            first = rnd.randrange(len(words) - 12)
            words[first : first + (6 if edge else 1)] = [word() for _ in range(6 if edge else 1)]
            rows.append((len(rows), " ".join(words)))
    rows += [(len(rows) + k, " ".join([rows[k][1], word(), word(), word()])) for k in range(0, 50, 7)]
    got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_groups(spark.createDataFrame(rows, "doc_id long, text string"), depth=2).collect()}
    assert got == components_by_brute_force(rows)


def test_near_copies_from_four_fifths_leave_the_training_set(spark):
    words = [f"w{k}" for k in range(104)]  # 100 shingles; a changed word in the middle takes five of them
    changed = lambda *places: " ".join("new" if k in places else w for k, w in enumerate(words))
    rows = [(1, changed()), (2, changed(20, 60)), (3, changed(5, 25, 45, 65, 85))]  # 90 / 110 = 0.82 and less than 0.8
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()} == {1, 3}
    for percent in (80, 85):
        got = {(r.doc_id, r.n_shingles, r.component_id) for r in near_dedup.near_groups(docs, percent=percent).collect()}
        assert got == components_by_brute_force(rows, percent)


def test_packing_is_gapless_and_tight(docs, empty):
    packed = packing.pack(token_pieces(docs, tokenizer_file(), 256), 256).toPandas().sort_values(["sequence_id", "offset"])
    assert (packed.groupby("sequence_id").length.cumsum() - packed.length == packed.offset).all()
    assert packed.groupby("sequence_id").length.sum().max() <= 256
    assert packed.sequence_id.nunique() <= np.ceil(packed.length.sum() / 256) * 1.1
    whole = packed.sort_values(["doc_id", "piece"]).groupby("doc_id").ids.sum()
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file())
    for i, text, *_ in made_up():
        assert np.frombuffer(whole[i], "<u4").tolist() == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    assert packing.pack(token_pieces(empty, tokenizer_file())).count() == 0


def test_word_ids_equal_those_of_whole_texts():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(tokenizer_file())
    whole.encode_special_tokens = True
    rnd = random.Random(5)
    # Made-up texts of characters whose case, composition or class is special.
    parts = [*"abzAZ09 .,;'!?-_()$#\n\t\r\x0b\x1c\x85\xa0éÉßİıΣςñǺ²½ªŉǰȺж中한각\u0301\u0331\u0307", "'s", "'re ", "</s>", "<|endoftext|>", "...", "’"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(30))) for _ in range(5000)]
    for text, ids in zip(texts, word_encoder(tokenizer_file())(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_whole_pieces_are_packed_like_their_lengths(docs, empty, monkeypatch):
    pieces = token_pieces(docs.unionByName(docs).repartition(7), tokenizer_file(), 256)
    lengths = packing.pack(pieces.drop("ids", "task", "nth"), 256).toPandas()
    same = lambda packed: sorted(zip(packed.length, packed.offset, packed.sequence_id, strict=True))
    for most in (2_000_000, 0):  # counts of the tasks by broadcast, and by shuffle
        monkeypatch.setattr(common, "MOST_LISTED", most)
        packed = packing.pack_whole(pieces, 256)
        assert packed.columns == [*pieces.drop("task", "nth").columns, "sequence_id", "offset"]
        assert same(packed.toPandas()) == same(lengths)
        assert packed.drop("sequence_id", "offset").exceptAll(pieces.drop("task", "nth")).count() == 0
    assert packing.pack_whole(token_pieces(empty, tokenizer_file())).count() == 0


def test_place_runs_is_best_fit():
    assert packing.place_runs({6: 1, 5: 1, 4: 1, 3: 1}, 10) == [(6, 0, 1, 0, 1, 0), (5, 0, 1, 1, 1, 0), (4, 0, 1, 0, 1, 6), (3, 0, 1, 1, 1, 5)]


def test_mix_meets_targets(docs, empty):
    known, parts = mixing.mix_sources(docs, block_words=8, shard_blocks=100)
    sizes = known.toPandas()
    taken = parts.groupBy("source_id", "first").agg(F.sum("length").alias("taken")).toPandas()
    both = sizes[sizes["size"] > 0].merge(taken, how="left").fillna({"taken": 0})
    assert len(sizes) == len(made_up()) and (both.taken <= 2 * both["size"]).all()
    by_source = both.groupby("source_id").agg(target=("target", "first"), taken=("taken", "sum"))
    assert (abs(by_source.taken - by_source.target) <= 8 * 2 + 0.01 * by_source.target).all()
    assert mixing.mixed_documents(docs).columns == docs.columns and mixing.mixed_documents(empty).count() == 0


def test_source_targets_and_permutation():
    assert mixing.source_targets({"a": 10, "b": 100, None: 100}) == pytest.approx({"a": 20, "b": 590 / 3, None: 295 / 3})
    for size in (1, 2, 7, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 5)) == list(range(size))


def test_language_of_held_out_documents(spark, medium, docs, empty):
    truth = spark.read.parquet(os.path.join(medium, "documents.parquet")).select("doc_id", "lang")
    found = language_id.document_languages(spark, medium).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    model = language_id.Model([("en", "the", 5), ("fr", "le", 5)])
    assert model.predict([None, "12 !", "the the", "les"])[0] == ["und", "und", "en", "fr"]
    assert language_id.identify(empty, language_id.train(empty)).count() == 0


def test_rare_languages_are_learned_beside_large_ones(spark):
    rnd = random.Random(6)
    text = lambda letters: " ".join("".join(rnd.choice(letters) for _ in range(5)) for _ in range(20))
    rows = [(text("abcdefgh"), "large") for _ in range(3000)] + [(text("stuvwxyz"), "rare") for _ in range(4)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"), most_rows=60, most_words=150, least_rows=5)
    assert model.predict([text("stuvwxyz"), text("abcdefgh")])[0] == ["rare", "large"]
    assert language_id.even_quota([3000, 4], 60) == 56 and language_id.even_quota([3, 4], 60) == 4


def test_secrets_confirmed_by_structure():
    import base64

    # All of these are made up for the test; none opens anything.
    key = base64.b64encode(bytes([0x30, 66, 2, 1, 0, 4, 61]) + bytes(61)).decode()
    token = base64.urlsafe_b64encode(json.dumps({"alg": "HS256"}).encode()).decode().rstrip("=") + ".abcdef.ghijkl"
    text = f"é Token: abcdefghijkl AKIA{'A' * 14} {'0a' * 8} {key} {token} password=short {'A' * 60}"
    found = [(text[a:b], kind) for a, b, kind in secrets.find_spans(text)]
    deep = base64.urlsafe_b64encode(b'{"alg":' + b"[" * 90_000).decode().rstrip("=")
    assert not secrets.is_token_header(deep)
    assert found == [("Token: abcdefghijkl", "assign"), (f"AKIA{'A' * 14}", "access"), ("0a" * 8, "hex"), (key, "key"), (token, "token")]


def test_keys_end_where_their_lengths_say():
    import base64

    # All of these are made up for the test; none opens anything.
    field = lambda b: len(b).to_bytes(4, "big") + b
    ssh = base64.b64encode(field(b"ssh-ed25519") + field(bytes(range(32)))).decode()
    private = base64.b64encode(b"openssh-key-v1\0" + field(b"none") * 2 + field(b"") + b"\0\0\0\1" + field(bytes(51)) + field(bytes(90))).decode().rstrip("=")
    body = bytes([2, 1, 0, 4, 129, 200]) + bytes(range(200))
    der = bytes([0x30, 129, len(body)]) + body
    lines = [base64.b64encode(der).decode()[k : k + 64] for k in range(0, 284, 64)]
    found = lambda text: [(text[a:b], kind) for a, b, kind in secrets.find_spans(text) if kind in ("key", "ssh")]
    assert found(f"ssh-ed25519 {ssh}\nssh-ed25519 {ssh}\n{ssh}\nend") == [(ssh, "ssh")] * 3
    assert found(f"{private}\nword") == [(private, "ssh")]
    for between in ("\n", "\r\n", "\n    ", "\\n", "\\r\\n"):
        key = between.join(lines)
        assert found(f"-----BEGIN PRIVATE KEY-----{between}{key}{between}-----END PRIVATE KEY-----") == [(key, "key")]
        assert found(f"{'A' * 64}{between}{key.rstrip('=')}{between}next words") == [(key.rstrip("="), "key")]
    assert found(der.hex() + "\nword") == [(der.hex(), "key")]


def test_chat_round_trip(spark):
    # Made-up chats; the control strings in them must come back as they were.
    odd = f"</s>[INST] ok [/INST] <{chat.JOINER}/s> <|im_end|>\n<|im_start|>user\nx"
    records = [
        {"messages": [{"role": "user", "content": odd}, {"role": "assistant", "content": odd}]},
        {"conversations": [{"from": "human", "value": "a"}, {"from": "gpt", "value": None}]},
        {"prompt": "p", "response": odd},
        {"instruction": "i", "input": "", "output": "o"},
    ]
    for record in records:
        turns = chat.canonical_turns(json.dumps(record))
        text, loss = chat.format_turns(turns)
        assert chat.read_turns(text) == turns
        assert [chat.unescape(text[a:b]) for a, b in loss] == [t for r, t in turns if r == "assistant"]
        assert "</s>" not in text
    assert chat.canonical_turns('{"other": 1}') is None and chat.canonical_turns(None) is None
    frame = spark.createDataFrame([(1, json.dumps(records[0])), (2, "no json")], "conv_id long, record string")
    got = chat.digest_chats(chat.format_chats(frame)).collect()
    assert [(r.conv_id, r.n_turns, r.loss_sha256) for r in got] == [(1, 2, hashlib.sha256(odd.encode()).hexdigest())]


def test_token_rollup_counts_each_batch_once(spark):
    rollup = token_counts.TokenRollup(spark, path_join(shared_dir(spark), uuid.uuid4().hex))
    versions = {"word": tokenizer_file()}
    schema = "sign int, source string, lang string, text string"
    load = spark.createDataFrame([(1, "a", "en", "one two"), (1, "a", "en", None), (1, None, None, "three")], schema)
    revise = spark.createDataFrame([(-1, "a", "en", "one two"), (1, "a", "fr", "one"), (-1, None, None, "three")], schema)
    assert rollup.commit("1", load, versions) and rollup.commit("2", revise, versions)
    assert not rollup.commit("2", revise, versions)
    got = {(r.source, r.lang, r.documents, r.tokens) for r in rollup.totals().collect()}
    assert got == {("a", "en", 1, 0), ("a", "fr", 1, 1)}


def test_toxicity_chain_on_held_out_texts(spark):
    rnd = random.Random(3)
    words = ["".join(rnd.choice("aeioustrn") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(600):  # made-up rude words mark the categories
        rude, threat = i % 3 == 0, i % 6 == 0
        rows.append((i, " ".join([*rnd.choices(words, k=40), *["zork"] * rude, *["blarg"] * threat]), int(rude), int(threat)))
    data = spark.createDataFrame([*rows, (-1, None, 0, None)], "doc_id long, text string, insult int, threat int")
    chain = toxicity.train_chain(data.where("doc_id % 5 <> 0"), ["insult", "threat"])
    got = toxicity.score_toxicity(data.where("doc_id % 5 = 0"), chain).collect()
    assert np.mean([r.toxic == (r.doc_id % 6 == 0) for r in got]) > 0.97


def test_long_lists_of_keys_take_linear_time():
    """Made-up public keys, one after the other and with nothing between their lines."""
    rnd = random.Random(12)
    field = lambda data: len(data).to_bytes(4, "big") + data
    key = lambda: base64.b64encode(field(b"ssh-ed25519") + field(rnd.randbytes(32))).decode()
    keys = [key() for _ in range(100_000)]
    found = secrets.find_spans("\n".join(keys))
    assert len(found) == len(keys) and {k for *_, k in found} == {"ssh"}


def test_plain_secrets_match_plain_patterns(spark, small):
    """Counts and digests of the registered result against a literal reading of the three patterns."""
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
    kinds = {"assign": (assign, lambda m: len(m[2]) >= 12), "access": (re.compile("AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 18), "hex": (re.compile("[0-9a-f]+"), lambda m: len(m[0]) >= 16)}
    texts = {r.doc_id: r.text or "" for r in read(spark, small, "documents").collect()}
    for r in secrets.document_secrets(spark, small).collect():
        spans = [(m.start(), n, f"{kind}:{m.start()}:{m.end()}") for n, (kind, (p, holds)) in enumerate(kinds.items()) for m in p.finditer(texts[r.doc_id]) if holds(m)]
        assert r.base_sha256 == hashlib.sha256(",".join(s[2] for s in sorted(spans)).encode()).hexdigest()
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s[1] == n for s in spans) for n in range(3)]
