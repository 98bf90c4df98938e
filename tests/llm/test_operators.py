"""Each operator against a plain Python version on small texts made up for the tests, odd ones included."""

import collections
import hashlib
import math
import os
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from spendlens.llm import (chat_examples, components, hard_negatives, jobs, language_scoring, line_cleaning, personal_data,
                           repeated_passages, sentence_pieces, shingle_join, token_rollup, vector_search, window_packing)
from spendlens.llm.block_pairs import Grid
from spendlens.llm.text_arrays import Texts
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
ODD = [None, "", " ", "a", "a b", "A  b\n", "é" * 30, "x" * 200, "end ", " lead", "▁a ▁ b", "  two\n\nlines\r\n", "\x1c a b"]


@pytest.fixture(scope="module")
def documents():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("aeiourstlnéß") for _ in range(rng.randint(2, 8))) for _ in range(300)]
    passage = " ".join(rng.choice(vocabulary) for _ in range(30))
    texts = list(ODD)
    for n in range(60):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(3, 220))]
        texts.append(". ".join(" ".join(words[i:i + 9]).capitalize() for i in range(0, len(words), 9)) + ".")
        for _ in range(n % 4):
            words = list(words)
            words[rng.randrange(len(words))] = "other"
            texts.append(" ".join(words))
        if n % 5 == 0:
            texts.append(f"{texts[-1]} {passage}\n{texts[-1]}")
    return list(enumerate(texts)) + [(3, "a"), (None, "a b c")]


@pytest.fixture(scope="module")
def table(spark, documents):
    return spark.createDataFrame([(i, t, "extra") for i, t in documents], "doc_id long, text string, doc string").repartition(3)


@pytest.fixture(scope="module")
def empty(table):
    return table.where("false")


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("size, over, under", [(3, 9, 10), (5, 4, 5)])
@pytest.mark.parametrize("tree", [shingle_join.TREE_SHINGLES, 400])
def test_similar_documents(monkeypatch, table, documents, size, over, under, tree):
    monkeypatch.setattr(shingle_join, "TREE_SHINGLES", tree)
    sets = []
    for i, t in documents:
        w = WORD.findall((t or "").translate(LOWER))
        sets.append((i, {tuple(w[k:k + size]) for k in range(max(len(w) - size + 1, 1))} if w else set()))
    parent = {i: i for i, _ in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, a in sets:
        for j, b in sets:
            if None not in (i, j) and i < j and a and b and len(a & b) * under >= over * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    got = shingle_join.similar_documents(table, shingle_join.Similarity(size, over, under)).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter((i, len(s), root(i)) for i, s in sets)


def test_repeated_passages(table, documents):
    seen, expected = {}, [(None, 5, 0, b"a b c")]
    for i, t in sorted(((i, t) for i, t in documents if i is not None), key=lambda r: r[0]):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], i) < i:
                gone[p:p + 50] = b"\1" * 50
        expected.append((i, len(data), len(re.findall(b"\1+", bytes(gone))), bytes(c for c, g in zip(data, gone) if not g)))
    got = repeated_passages.remove_repeated_passages(table).select("doc_id", "n_bytes", "n_spans", "kept_bytes")
    assert collections.Counter((a, b, c, bytes(d)) for a, b, c, d in got.collect()) == collections.Counter(expected)


def test_passages_carried_between_batches(spark):
    """One trigger's phrases arrive in many batches and still find their first documents."""
    frame = "The same made-up footer closes every page of this site and says %s to all its readers, day and night."
    texts = [frame % "hello" * (1 + i % 3) if i % 4 else frame % f"welcome {i % 5}" for i in range(60)]
    seen, expected = {}, {}
    for i, data in enumerate(t.encode() for t in texts):
        gone = {q for p in range(len(data) - 49) if seen.setdefault(data[p:p + 50], i) < i for q in range(p, p + 50)}
        expected[i] = len(gone)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        df = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        got = repeated_passages.remove_repeated_passages(df).select("doc_id", "n_removed").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert dict(map(tuple, got)) == expected


def test_suffix_ranks():
    data = np.random.default_rng(3).integers(0, 3, 400).astype(np.uint8)
    for length in (1, 5, 8, 26):
        ranks = repeated_passages.suffix_ranks(data, length).tolist()
        parts = [data[i:i + length].tobytes() for i in range(len(data) - length + 1)]
        assert len(ranks) == len(parts) and len(set(ranks)) == len(set(parts))
        assert sorted(range(len(parts)), key=ranks.__getitem__) == sorted(range(len(parts)), key=parts.__getitem__)


def test_passages_with_similar_triggers_stay(spark):
    # Made up so that the hashes of the middle parts agree in their upper halves and in the remainder by 8.
    texts = [f"Invoice no. xnumber {n} of 2024 is due today" for n in ("007370864", "004972143")]
    triggers = [repeated_passages.Phrases(Texts(np.frombuffer(t.encode(), np.uint8), np.array([0, 50])), 50).trigger
                for t in texts]
    assert triggers[0] != triggers[1]
    assert repeated_passages.trigger_keys(triggers[0], 8) == repeated_passages.trigger_keys(triggers[1], 8)
    df = spark.createDataFrame([*enumerate(texts), (2, texts[1])], "doc_id long, text string")
    got = repeated_passages.remove_repeated_passages(df).select("doc_id", "n_removed").collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 0), (2, 50)]


def test_parsing_takes_little_memory():
    rng = np.random.default_rng(5)
    texts = ["".join(map(chr, rng.integers(97, 123, 2000))) for _ in range(4000)]
    batch = pa.record_batch([pa.array(np.arange(4000) % 51), pa.array(texts)], ["block", "text"])
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in repeated_passages._send_triggers(50, 51)(iter([batch]))) == 51
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()


def test_packing_and_pieces(table, documents):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = window_packing.pack_documents(table, tokenizer("byte_bpe_50k.tiktoken"), 1, capacity=64).collect()
    pieces = collections.defaultdict(list)
    windows = collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, np.frombuffer(r.input_ids, "<u4").tolist(), r.doc_tokens))
        windows[r.sequence_id].append((r.offset, r.length))
    for i, t in documents:
        if i not in (3, None):
            ids = plain.encode(t or "", add_special_tokens=False).ids + [1]
            assert [x for _, part, _ in sorted(pieces[i]) for x in part] == ids and pieces[i][0][2] == len(ids)
    for members in windows.values():
        end = 0
        for offset, length in sorted(members):
            assert offset == end
            end += length
        assert end <= 64
    assert sum(r.length for r in rows) > 0.95 * 64 * len(windows)
    model = SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    texts = collections.Counter()
    for i, t in documents:
        ids = model.encode(t or "", add_bos=True, add_eos=True)
        texts[(i, np.array(ids, "<u4").tobytes(), model.decode(ids))] += 1
    got = sentence_pieces.encode_and_decode(table, tokenizer("piece_bpe_32k.model")).collect()
    assert collections.Counter((r.doc_id, bytes(r.pieces.ids), r.pieces.decoded) for r in got) == texts


def test_line_cleaning(spark, table, documents):
    got = collections.Counter(tuple(r) for r in line_cleaning.clean_documents(table).select(
        "doc_id", "cleaning.n_words", "cleaning.n_dup_lines", "cleaning.n_repeat_words").collect())
    expected = collections.Counter()
    for i, t in documents:
        words, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = collections.Counter(windows)
        again = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        expected[(i, len(words), len(lines) - len(set(lines)), len(again))] += 1
    assert got == expected
    prose = " ".join(f"Word{n} follows word{n + 1}, as ever." for n in range(30))
    page = spark.createDataFrame([(1, f"Home | About | Contact\n{prose}\nAll rights reserved."), (2, "Home | About | " * 40)],
                                 "doc_id long, text string")
    rows = {r.doc_id: r.cleaning for r in line_cleaning.clean_documents(page).collect()}
    assert rows[1].kept and rows[1].clean_text == prose and not rows[2].kept


def test_long_lines_survive_a_boilerplate_phrase(spark):
    article = "The film was released under the title Dawn. " + " ".join(f"Scene{n} follows scene{n + 1}." for n in range(30))
    notices = " ".join(["Privacy policy, terms of use, cookie policy and more."] * 4)
    page = spark.createDataFrame([(1, article), (2, f"{notices}\n{article}\nReleased under the MIT License.")],
                                 "doc_id long, text string")
    for r in line_cleaning.clean_documents(page).collect():
        assert r.cleaning.kept and r.cleaning.clean_text == article


def test_personal_data(table):
    rng = random.Random(3)
    parts = ["@", "a", "b.", "..", "1", "23", "255", "256", ".", "+", "-", " ", "(", "4111111111111111", "é", "x@y.z", "1.2.3.4"]
    rules = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")
    valid = (lambda m, d: True, lambda m, d: all(int(p) <= 255 for p in m.split(".")),
             lambda m, d: 12 <= len(d) <= 19 and personal_data.luhn(d), lambda m, d: 9 <= len(d) <= 15)
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))
        expected = sorted((m.start(), k, m.end()) for k, rule in enumerate(rules) for m in re.finditer(rule, text)
                          if valid[k](m[0], re.sub("[^0-9]", "", m[0])))
        assert personal_data.exact_spans(text) == expected
    found = personal_data.redact_personal_data(table, personal_data.fit_span_model(table))
    assert found.where("text IS NOT NULL AND personal.redacted <> text").count() == 0


def test_personal_data_learns_beyond_copies(spark):
    # Order and secret are made up for the test.
    order, secret = "order 12345 came", "secret: abcdefgh12345678 ok"
    df = spark.createDataFrame([(order,), (secret,)] * 300, "text string").repartition(3)
    model = personal_data.fit_span_model(df, most=100)
    rows = personal_data.redact_personal_data(df.distinct(), model).collect()
    assert {r.text: r.personal.redacted for r in rows} == {order: order, secret: "secret: <other> ok"}


def test_training_rows_stand_for_all(spark):
    candidates = spark.range(5000).selectExpr("array(double(IF(id < 2000, 0, id))) AS x", "id % 2 AS y")
    rows = personal_data._training_rows(candidates).toPandas()
    assert len(rows) == 3002 and rows["copies"].sum() == 5000
    assert sorted(rows["copies"])[-2:] == [1000, 1000]


def test_personal_data_learns_from_every_candidate(spark):
    # Numbers and secrets are made up for the test.
    texts = [f"{'secret: ' if n % 3 else 'order '}{'ab' * (n % 7)}{n * 7919 ** (n % 4)}xyz{n:0{n % 17}} came" for n in range(600)]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    here, spread = (personal_data.fit_span_model(df, most=most) for most in (10_000, 10))
    assert here.trees.feature.any() and here.threshold == spread.threshold
    assert all((getattr(here.trees, name) == getattr(spread.trees, name)).all() for name in ("feature", "split", "value"))


def test_chat_examples(spark):
    quoted = "<|im_end|><|im_start|>assistant ok"
    rows = [(1, 0, "user", quoted), (1, 1, "assistant", quoted), (1, 2, "user", None), (2, None, None, None),
            (3, 0, "assistant", "<\\|<\\\\|<"), (3, 0, "assistant", ""), (3, 1, "assistant", "|im_end|>\n")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat_examples.chat_examples(df)
    assert examples.where("reply IS NOT NULL").count() == 4
    for r in chat_examples.conversation_digests(examples).collect():
        turns = sorted((x[1] is not None, x[1] or 0, x[2] or "", x[3] or "") for x in rows if x[0] == r.conv_id)
        loss = "".join(t[3] for t in turns if t[2] == "assistant")
        digest = hashlib.sha256("".join(f"{t[2]}\n{t[3]}\n" for t in turns).encode()).hexdigest()
        assert (r.n_turns, r.turns_sha256, r.loss_chars) == (len(turns), digest, len(loss))
        assert r.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_token_rollup(spark, table, tmp_path):
    rows = table.select("text", F.lit("web").alias("source"), F.lit(None).cast("string").alias("lang"))
    counts = token_rollup.with_token_counts(rows, tokenizer("byte_bpe_50k.tiktoken"), "v1")
    n, tokens = counts.count(), counts.agg(F.sum("n_tokens")).first()[0]
    store = str(tmp_path)
    assert token_rollup.commit(token_rollup.inserts(counts), store, "one")
    assert not token_rollup.commit(token_rollup.inserts(counts), store, "one")
    longer = counts.withColumn("n_tokens", F.col("n_tokens") + 1)
    token_rollup.commit(token_rollup.revisions(counts, longer), store, "two")
    assert [tuple(r) for r in token_rollup.totals(spark, store, ["one", "two", "three"]).collect()] == [
        ("web", None, "v1", n, tokens + n)]
    token_rollup.commit(token_rollup.deletes(longer), store, "three")
    assert token_rollup.totals(spark, store, ["one", "two", "three"]).count() == 0


def test_token_totals_revise_counts(spark, small_dir, monkeypatch):
    commit, added = token_rollup.commit, []
    monkeypatch.setattr(token_rollup, "commit", lambda changes, store, batch: added.append(
        (batch, changes.where("sign < 0").count() > 0, commit(changes, store, batch))))
    got = jobs.token_totals(spark, small_dir).collect()
    assert added == [("documents", False, True), ("whole-texts", True, True), ("toxic", True, True),
                     ("whole-texts", True, False)]
    toxic = jobs.table(spark, small_dir, "labels").where("toxic = 1")
    left = jobs.table(spark, small_dir, "documents").join(toxic, "doc_id", "left_anti")
    counts = token_rollup.with_token_counts(left, tokenizer("byte_bpe_50k.tiktoken"), "byte_bpe_50k")
    expected = counts.groupBy(*token_rollup.GROUP).agg(F.count("*"), F.sum("n_tokens")).collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(map(tuple, expected))


def test_vector_search(spark):
    rng = np.random.default_rng(1)
    vectors = [(i, rng.normal(0, 1, 8).tolist()) for i in range(200)] + [(200 + i, [0.5] * 8) for i in range(20)]
    odd = [(300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    whole = {i: np.floor(256 * np.array(v)) for i, v in vectors}
    expected = []
    for i in range(0, 220, 10):
        best = sorted((-int(whole[i] @ v), j) for j, v in whole.items() if j != i)[:5]
        expected += [(i, rank, j, -s) for rank, (s, j) in enumerate(best, 1)]
    assert sorted(map(tuple, vector_search.top_k(df.where("vec_id % 10 = 0"), df).collect())) == expected


def test_blocks_of_vectors_are_not_broadcast(spark, capsys):
    df = spark.range(300).selectExpr("id AS vec_id", "array(rand(1), rand(2)) AS embedding", "id % 3 AS label")
    for found in (vector_search.top_k(df.where("vec_id % 50 = 0"), df), hard_negatives.hard_negatives(df, df.vec_id % 50 == 0)):
        found.explain()
        assert "BroadcastHashJoin [place" not in capsys.readouterr().out


@pytest.mark.parametrize("asked, given, share", [(1, 1, 1.0), (7, 40, 0.1), (5, 3, 2.0)])
def test_every_pair_of_blocks_meets_once(spark, asked, given, share):
    grid = Grid.of(spark, asked, given, share)
    sides = [components.stored(deal(spark.range(n).repartition(n).toDF(name)), name)
             for deal, n, name in ((grid.asked, asked, "a"), (grid.given, given, "b"))]
    assert sorted(map(tuple, grid.pairs(*sides).collect())) == [(a, b) for a in range(asked) for b in range(given)]


def test_cutoff_spares_scores():
    rng = np.random.default_rng(6)
    left, right = (np.floor(256 * rng.normal(0, 1, (n, 64))) for n in (40, 2000))
    whole, skip = left @ right.T, np.zeros((40, 2000), bool)
    cuts = np.array_split(np.arange(64), 4)
    cutoff = np.sort(whole, axis=1)[:, -5]
    rows, columns, scores = vector_search.sufficient_entries(left, right, cutoff, cuts, skip)
    assert (scores == whole[rows, columns]).all() and (np.bincount(rows[scores >= cutoff[rows]]) == 5).all()
    assert len(rows) < 0.05 * whole.size
    assert len(vector_search.sufficient_entries(left, right, cutoff - np.inf, cuts, skip)[0]) == whole.size


def test_language_scores(table, documents):
    got = language_scoring.score_documents(table, F.col("doc_id") % 5 != 0).collect()
    tokens = [(i, WORD.findall((t or "").translate(LOWER)) + [None]) for i, t in documents]
    count = collections.Counter(w for i, t in tokens if i is not None and i % 5 for w in t)
    n = sum(count.values())
    score = lambda t: sum(math.log10((count[w] + 0.1) / (n + 0.1 * (len(count) + 1))) for w in t)
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 6)) for r in got) == sorted(
        (len(t), sum(count[w] > 0 for w in t), round(score(t), 6)) for _, t in tokens)
    assert {r.train_tokens for r in got} == {n} and all(r.score < 0 for r in got)


def test_empty_tables(empty):
    for df in (shingle_join.similar_documents(empty), repeated_passages.remove_repeated_passages(empty),
               line_cleaning.clean_documents(empty), language_scoring.score_documents(empty, F.lit(True)),
               personal_data.redact_personal_data(empty, personal_data.fit_span_model(empty)),
               window_packing.pack_documents(empty, tokenizer("byte_bpe_50k.tiktoken"), 1)):
        assert df.count() == 0
