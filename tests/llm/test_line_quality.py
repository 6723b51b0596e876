"""Quality rules: exact statistics by brute force, verdicts on held-out labelled documents."""

import os
import re
from collections import Counter

import numpy as np

from tarmac.llm.line_quality import LineField, judge_documents, train_line_field
from tarmac.llm.tables import read_table


def slow_statistics(text):
    t = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    seen, dup = set(), 0
    for line in t.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    runs = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    count = Counter(runs)
    again = {i + k for i, r in enumerate(runs) if count[r] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), dup, len(again), len(w) < 50 or 100 * len(again) > 50 * len(w)


def test_statistics_equal_brute_force(spark):
    texts = ["", None, " \n\n ", "a b c a b c", "é ü# é\nx\n x\nx\r\nx", "a\n" * 70, "| ".join(map(str, range(90))), "x" * 500_000, "a b c d\n\na b c d\n" * 20 + " ".join(map(str, range(200)))]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    field = LineField(np.zeros((11, 2)), np.zeros((2, 2)))
    got = {r.doc_id: r for r in judge_documents(df, field).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == slow_statistics(t)
    assert judge_documents(df.limit(0), field).count() == 0


def test_decoding_equals_all_paths():
    from itertools import product

    r = np.random.default_rng(2)
    field, first = LineField(r.normal(size=(3, 2)), r.normal(size=(2, 2))), np.array([0, 4, 4, 5, 11])
    x = r.normal(size=(11, 3))
    got = field.decode(x, first)
    for a, b in zip(first, first[1:]):
        value = lambda p: sum((x[a + i] @ field.weights)[k] for i, k in enumerate(p)) + sum(field.moves[i, j] for i, j in zip(p, p[1:]))
        assert tuple(got[a:b]) == max(product((0, 1), repeat=b - a), key=value)


def test_verdicts_on_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    field = train_line_field(docs, labels.where("doc_id % 2 = 0"), sample=300)
    rows = judge_documents(docs, field).where("not base_failed").join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    print(len(good), np.mean(good), len(bad), np.mean(bad))
    assert np.mean(good) > 0.99 and np.mean(bad) < 0.05


def test_without_labels_all_lines_are_content(spark):
    docs = spark.createDataFrame([(1, " ".join(map(str, range(60))))], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert judge_documents(docs, train_line_field(docs, labels)).first().kept
