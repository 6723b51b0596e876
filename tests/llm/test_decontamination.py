"""Benchmark items in documents: plain copies by search, reworded ones planted by the test."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from tarmac.llm.decontamination import common_subsequence, drop_leaked_documents, find_benchmark_items
from tarmac.llm.tables import read_table


def test_longest_common_subsequence():
    r = random.Random(4)
    for _ in range(200):
        a, b = r.choices(range(6), k=r.randint(1, 30)), r.choices(range(8), k=r.randint(0, 40))
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        places = {}
        for k, w in enumerate(a):
            places[w] = places.get(w, 0) | 1 << k
        assert common_subsequence(places, len(a), b) == table[-1, -1]


def test_all_copies_in_documents_are_found(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    got = {(r.doc_id, r.item_id) for r in find_benchmark_items(docs, items).collect()}
    texts = {r.item_id: " ".join(r.text.split()) for r in items.collect()}
    want = {(d.doc_id, i) for d in docs.where("text is not null").collect() for whole in [" ".join(d.text.split())] for i, t in texts.items() if t in whole}
    assert want <= got and len(got - want) <= 2


def test_long_items_with_many_copies(spark):
    r = random.Random(5)
    word = lambda: "".join(r.choices("abcdefghij", k=6))
    items = {i: [word() for _ in range(200)] for i in range(3)}
    rows = []
    for d in range(240):
        text = [word() if r.random() < 0.1 and d % 4 == 0 else w for w in items[d % 3]]
        rows.append((d, " ".join([word() for _ in range(r.randint(0, 90))] + text + [word() for _ in range(50)])))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()], "item_id int, text string")
    assert {(x.doc_id, x.item_id) for x in find_benchmark_items(docs, benchmark).collect()} == {(d, d % 3) for d in range(240)}


def test_reworded_items(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choices("abcdefghij", k=5))
    filler = [word() for _ in range(300)]
    items = {i: [word() if r.random() < 0.7 else "the" for _ in range(r.randint(12, 50))] for i in range(40)}
    rows, want = [(900, None), (901, ""), (902, "the " * 5000)], set()
    for d in range(200):
        body = r.choices(filler, k=r.randint(10, 400))
        if d % 3 == 0:
            i, at = r.randrange(40), r.randint(0, len(body))
            text = [word() if r.random() < 0.15 else w.upper() for w in items[i] if r.random() > 0.05]
            body[at:at] = text
            want.add((d, i))
        rows.append((d, " ".join(body)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(98, None), (99, "a b")], "item_id int, text string")
    got = {(x.doc_id, x.item_id) for x in find_benchmark_items(docs, benchmark, block=30).collect()}
    assert len(got & want) >= 0.95 * len(want) and len(got - want) <= 1
    left = drop_leaked_documents(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(rows) - len({d for d, _ in got})
    assert find_benchmark_items(docs, benchmark.limit(0)).count() == 0 == find_benchmark_items(docs.limit(0), benchmark).count()


def test_documents_are_judged_one_by_one_without_ids(spark):
    r = random.Random(8)
    text = lambda n: " ".join("".join(r.choices("abcdefghij", k=5)) for _ in range(n))
    item = text(30)
    rows = [(None, text(80)), (None, f"{text(40)} {item} {text(9)}"), (3, item), (3, text(60)), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = drop_leaked_documents(docs, spark.createDataFrame([(1, item)], "item_id int, text string"))
    assert sorted(left.collect(), key=str) == sorted([docs.collect()[k] for k in (0, 3, 4)], key=str)
