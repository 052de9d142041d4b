"""Vector search, token files, quotation linking and toxicity on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from evcharge.llm import gru, quotes, token_counts, toxicity, vector_search


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(np.round(rng.normal(size=(700, 8)), 1))]
    rows += [(700, None, "x"), (701, [1.0, None] * 4, "x"), (702, [float("nan")] * 8, "x"), (703, [float("inf")] * 8, "x"), (704, [0.5] * 3, "x"), (705, rows[100][1], "x")]
    table = spark.createDataFrame(rows, "vec_id long, v array<double>, id string")
    ready = vector_search.quantised(table, "vec_id", "v", 1024)
    whole = {i: np.floor(np.array(v) * 1024).astype(int) for i, v, _ in rows if v and None not in v and np.isfinite(v).all()}
    assert {r["id"] for r in ready.collect()} == set(whole)
    got = {}
    for r in vector_search.top_k_inner_products(ready.where("id % 100 = 0"), ready, 10, groups=3).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["id"], r["score"]))
    for q in range(0, 700, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == 8)[:10]
        assert sorted(got[q]) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert vector_search.top_k_inner_products(ready.limit(0), ready, 3).count() == 0


def test_repeated_query_rows_count_once(spark):
    rows = spark.createDataFrame([(i, [i, 1]) for i in range(30)], "id long, v array<long>")
    asked = rows.where("id = 3")
    got = vector_search.top_k_inner_products(asked.unionByName(asked), rows, 10, groups=2).orderBy("rank").collect()
    assert [r["id"] for r in got] == list(range(29, 19, -1))


def test_queries_are_not_broadcast(spark, capsys):
    rows = spark.range(40).selectExpr("id", "array(id, 1L) AS v")
    found = vector_search.top_k_inner_products(rows.where("id < 4"), rows, 2, groups=50)
    assert len(found.collect()) == 8
    found.explain()
    assert "BroadcastHashJoin" not in capsys.readouterr().out


def test_documents_reach_over_blocks_and_files(spark, tmp_path):
    rng = random.Random(4)
    docs = [[rng.randrange(1, 60000) for _ in range(rng.choice([0, 1, 3, 40, 900]))] for _ in range(60)]
    data = np.array([t for d in docs for t in [*d, 0]] + [5, 6], "<u2")
    for i, part in enumerate(np.array_split(data, 7)):
        part.tofile(tmp_path / f"{i}.bin")
    got = token_counts.document_token_counts(spark, str(tmp_path), 0).orderBy("doc_no").collect()
    assert [r["n_tokens"] for r in got] == [*map(len, docs), 2]
    assert [r["start"] for r in got] == [sum(len(d) + 1 for d in docs[:i]) for i in range(61)]


def test_conversations_follow_quotes(spark):
    # Made-up mails.
    mails = [
        (1, "Shall we meet on\nMonday?"), (2, "Tuesday is better.\n\nOn Monday, Ann wrote:\n> Shall we  meet on\n> monday?"),
        (3, "Fine.\n\n> Tuesday is better.\n>\n>> Shall we meet on\n>> Monday?"), (4, "No.\n> Shall we meet on\n> Monday?"),
        (5, "Unrelated > text"), (6, "> nobody wrote this\nHello"), (7, None), (8, ""), (None, "lost"), (4, "No.\n> Shall we meet on\n> Monday?")]
    got = {r["last_id"]: [(t["message_id"], t["text"]) for t in r["turns"]] for r in quotes.conversations_from_quotes(
        spark.createDataFrame([(i, t, 0) for i, t in mails], "message_id long, text string, level int")).collect()}
    first = (1, "Shall we meet on\nMonday?")
    assert got == {3: [first, (2, "Tuesday is better."), (3, "Fine.")], 4: [first, (4, "No.")],
                   5: [(5, "Unrelated > text")], 6: [(6, "Hello")], 7: [(7, "")], 8: [(8, "")]}
    assert quotes.conversations_from_quotes(spark.createDataFrame([], "message_id long, text string")).count() == 0


def test_repeated_phrase_keeps_threads_apart(spark):
    # Made-up mails: "Thanks." answers two different messages and is answered in both threads.
    mails = [(1, "Here is the plan."), (2, "Thanks.\n\n> Here is the plan."), (11, "The room is booked."), (12, "Thanks.\n\n> The room is booked."),
             (13, "Welcome.\n\n> Thanks.\n\n>> The room is booked.")]
    got = quotes.conversations_from_quotes(spark.createDataFrame(mails, "message_id long, text string")).collect()
    assert sorted([t["message_id"] for t in r["turns"]] for r in got) == [[1, 2], [11, 12, 13]]


def test_thread_of_thousands_of_replies(spark):
    # Made-up mails: a chain of 3,000 replies, and 40 more answers to its first message.
    mails = [(0, "start"), *((i, f"reply {i}\n> {f'reply {i - 1}' if i > 1 else 'start'}") for i in range(1, 3001)), *((i, f"aside {i}\n> start") for i in range(4000, 4040))]
    got = {r["last_id"]: [(t["turn"], t["message_id"]) for t in r["turns"]] for r in quotes.conversations_from_quotes(
        spark.createDataFrame(mails, "message_id long, text string")).collect()}
    assert got == {3000: [(i, i) for i in range(3001)]} | {i: [(0, 0), (1, i)] for i in range(4000, 4040)}


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in gru.new_weights(3, 3).items()}
    x, mask = rng.normal(size=(4, 5, 3)), np.ones((4, 5))
    mask[2:, 1] = 0
    label, weight = np.array([0, 1, 1, 0, 1.0]), np.ones(5)
    _, g = gru.gradients(w, x, mask, label, weight)
    for k in w:
        for i in np.ndindex(w[k].shape):
            ends = []
            for step in (1e-5, -1e-5):
                moved = {n: v.copy() for n, v in w.items()}
                moved[k][i] += step
                ends.append(gru.gradients(moved, x, mask, label, weight)[0])
            assert abs((ends[0] - ends[1]) / 2e-5 - g[k][i]) < 1e-7


def test_all_of_a_text_without_spaces_is_read():
    model = toxicity.ToxicityModel(grams=np.random.default_rng(1).uniform(0, 1, 1 << toxicity.GRAM_BITS).astype(np.float32))

    def read(text):
        inputs = toxicity.WordInputs(model)
        windows, _ = toxicity.text_windows([text], inputs)
        return inputs.table()[windows[0]].tolist()

    start = "これは長い文" * 10
    assert read(start + "ばか") != read(start + "やあ")
    pieces = toxicity.text_words(start + "abcdefg")
    assert all(any((start + "abcdefg")[i:i + 5] in p for p in pieces) for i in range(len(start) + 3))


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(6)
    clean = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for doc in range(600):
        words = [rng.choice(clean) for _ in range(rng.choice([20, 300]))]
        if doc % 4 == 0:
            words[rng.randrange(len(words))] = "blorb" + rng.choice(["ish", "en", "a", "ung", str(doc)])  # an invented insult
        rows.append((doc, " ".join(words), 0.5))
        labels.append((doc, int(doc % 4 == 0)))
    rows += [(900, None, 0.5), (901, "", 0.5), (None, "word1", 0.5), (901, "", 0.5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    marked = spark.createDataFrame([*labels, (902, 1), (903, None), (None, 1)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, marked).collect()
    assert len(got) == len(rows) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 600]
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in held) >= 0.97 * len(held)
    kept = toxicity.without_toxic(docs, marked)
    assert kept.columns == docs.columns and kept.where("doc_id in (900, 901) or doc_id is null").count() == 4
    assert toxicity.score_toxicity(docs, marked.limit(0)).agg(F.max("score")).first()[0] == 0
