"""Language model: exact base scores, gradients, probabilities that add up, held-out gain."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tarmac.llm.language_model import Recurrent, Steps, _class_scores, document_scores, score_texts, train_language_model, train_recurrent
from tarmac.llm.tables import read_table


def tokens(text):
    t = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", t) + [None]


def test_base_scores_are_exact_and_model_is_better_on_held_out_texts(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = {r.doc_id: tokens(r.text) for r in read_table(spark, folder, "documents").collect()}
    held = {d for d in texts if zlib.crc32(str(d).encode()) % 7 == 2}
    count = Counter(w for d, t in texts.items() if d not in held for w in t)
    n, v = sum(count.values()), len(count)
    got = {r.doc_id: r for r in document_scores(spark, folder).collect()}
    assert got.keys() == texts.keys()
    for d, t in texts.items():
        r = got[d]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (d in held, len(t), sum(count[w] > 0 for w in t), n)
        assert r.base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t))
    base, score = (sum(getattr(got[d], k) for d in held) for k in ("base_score", "score"))
    print(base, score, sum(got[d].score > got[d].base_score for d in held), len(held))
    assert score > 0.97 * base


def test_states_do_not_depend_on_lanes():
    r = np.random.default_rng(0)
    net, edges = Recurrent.fresh(9, 8, 5, 1), np.array([0, 3, 4, 70, 75, 200])
    x, y = r.integers(0, 9, 200), r.integers(0, 5, 200)
    got = _class_scores(net, edges, x, y, lanes=3, window=7)
    for a, b in zip(edges, edges[1:]):
        state = np.zeros((1, 8), np.float32)
        for i in range(a, b):
            state = net.step(net.read(x[i : i + 1], np.array([len(net.before) - 1])), state)[0]
            assert got[i] == pytest.approx(net.log_classes(state)[0, y[i]], abs=1e-4)


def test_steps_follow_the_slope_of_the_loss():
    r = np.random.default_rng(5)
    net, edges = Recurrent.fresh(9, 8, 5, 1), np.array([0, 5, 20])
    x, y, none = r.integers(0, 9, 20), r.integers(0, 5, 20), np.full(20, len(net.before) - 1)
    loss = lambda: -float(_class_scores(net, edges, x, y, lanes=1, window=32).astype(float).mean())
    slopes = []
    for w in net.shared()[:4]:
        slope = np.zeros_like(w)
        for k in np.ndindex(w.shape):
            was = w[k]
            w[k] = was + 0.01
            up = loss()
            w[k] = was - 0.01
            slope[k] = (up - loss()) / 0.02
            w[k] = was
        slopes.append(slope)
    before = [w.copy() for w in net.shared()[:4]]
    train_recurrent(net, Steps(net), edges, x, y, none, none, window=32, lanes=1, rate=1e-3)
    for old, new, slope in zip(before, net.shared(), slopes):
        clear = np.abs(slope) > 0.02 * np.abs(slope).max()
        assert clear.any() and (np.sign(old - new)[clear] == np.sign(slope)[clear]).all()


def test_words_of_one_class_depend_on_what_came_before(spark):
    r = np.random.default_rng(3)
    docs = spark.createDataFrame([(i, " ".join(r.choice(["a b", "c d"], 60))) for i in range(1500)], "doc_id long, text string")
    model = train_language_model(docs, groups=1, bins=1, own_inputs=0)
    assert len(set(model.vocabulary.word_class)) == 1
    tries = spark.createDataFrame([(0, "a b c d a b"), (1, "a d c b a d")], "doc_id long, text string")
    right, wrong = (x.score for x in score_texts(tries, model).orderBy("doc_id").collect())
    assert right > wrong + 1


def test_all_documents_train_the_network(spark):
    r = np.random.default_rng(3)
    ids = [x.id for x in spark.range(5000).orderBy(F.xxhash64("id")).collect()]
    texts = ["x y " * 10] * 2500 + [" ".join(r.choice(["a b", "c d"], 30)) for _ in range(2500)]
    model = train_language_model(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string").repartition(3))
    tries = spark.createDataFrame([(0, "a b c d a b"), (1, "a d c b a d")], "doc_id long, text string")
    right, wrong = (x.score for x in score_texts(tries, model).orderBy("doc_id").collect())
    assert right > wrong + 1


def test_probabilities_of_next_words_add_up(spark):
    docs = spark.createDataFrame([(i, "a b a c d e"[: 2 * (i % 6) + 1]) for i in range(40)], "doc_id long, text string")
    model = train_language_model(docs, frequent=3)
    tries = spark.createDataFrame([(i, t) for i, t in enumerate(["", "a", "b", "c", "d", "e", "unseen"])], "doc_id long, text string")
    score = {r.doc_id: r.score for r in score_texts(tries, model).collect()}
    # the texts "x" hold the word and the end; the end after each word has at most probability 1
    assert sum(10**s for s in score.values()) <= 1 + 1e-6


def test_odd_rows(spark):
    rows = [(1, None, 1), (1, None, 1), (None, "x y", 2), (2, "z " * 30_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n long")
    got = score_texts(docs, train_language_model(docs.limit(0))).collect()
    assert sorted(r.n_tokens for r in got) == [1, 1, 3, 30_001] and all(r.n_known == 0 for r in got)
    assert score_texts(docs.limit(0), train_language_model(docs)).count() == 0
