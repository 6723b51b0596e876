"""Removal of repeated passages against a brute-force version."""

import random

from tarmac.llm.substring_dedup import remove_repeats


def slow_removal(docs, window):
    seen, out = {}, {}
    for d, t in sorted(docs.items()):
        w = (t or "").encode().split()
        gone = set()
        for i in range(len(w) - window + 1):
            key = tuple(w[i : i + window])
            if key in seen:
                gone.update(range(i, i + window))
            seen.setdefault(key, (d, i))
        out[d] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


def made_up_texts(seed):
    r = random.Random(seed)
    vocab = [f"w{i}" for i in range(400)] + ["é", "|", "The"]
    passage = [r.choices(vocab, k=r.randint(15, 60)) for _ in range(6)]
    docs = {}
    for d in range(120):
        w = []
        for _ in range(r.randint(0, 6)):
            w += r.choice(passage)[r.randint(0, 8) :] if r.random() < 0.6 else r.choices(vocab, k=r.randint(0, 50))
        docs[r.randint(0, 10**12)] = r.choice([" ", "\n", "  "]).join(w)
    docs |= {-5: None, -6: "", -7: "a " * 200, -8: "a b " * 60, 10**13: next(iter(docs.values())), 7: "x" * 400_000 + " y" * 30}
    return docs


def test_removal_equals_brute_force(spark):
    docs = made_up_texts(3)
    rows = [(d, t, 1, "clash") for d, t in docs.items()]
    df = spark.createDataFrame(rows + rows[:5], "doc_id long, text string, at int, spans string").repartition(5)
    got = remove_repeats(df).collect()
    assert len(got) == len(rows) + 5
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got} == slow_removal(docs, 20)


def test_rows_without_id_and_empty_table(spark):
    df = spark.createDataFrame([(None, "a " * 40), (1, None)], "doc_id long, text string")
    assert {(r.doc_id, r.n_words, r.n_removed) for r in remove_repeats(df).collect()} == {(None, 40, 0), (1, 0, 0)}
    assert remove_repeats(df.limit(0)).count() == 0
