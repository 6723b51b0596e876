"""SimHash near-duplicates against a brute-force version."""

import re

import pytest
import xxhash

from tarmac.llm.components import connected_components
from tarmac.llm.simhash import fingerprint_links, keep_one_per_group, near_duplicates


def slow_fingerprint(text):
    t = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", t)
    if not w:
        return 0
    runs = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))]
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << k for k in range(64) if 2 * sum(x >> k & 1 for x in h) > len(h))


def slow_groups(prints):
    group = {d: d for d in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3 and group[a] > group[b]:
                    group[a] = group[b]
                    changed = True
    return group


BASE = " ".join(f"word{i * i % 97} of{i}" for i in range(300))
TEXTS = {
    9: BASE, 4: BASE.upper(), 5: BASE + " end", 6: BASE.replace(" ", "  \n", 40), 7: "", 8: None, 3: " \t ",
    10: "two words", 11: "Two\nwords", 12: "one", 13: " é ü x\x1cy z", 14: "a b c", 15: "x " * 700, 16: BASE + " other end here",
    17: "word " + "y" * 300_000,
}


def test_groups_equal_brute_force(spark):
    rows = [(d, t, "clash", 1) for d, t in TEXTS.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string, component_id int")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    prints = {d: slow_fingerprint(t) for d, t in TEXTS.items()}
    assert {d: int(r.fingerprint, 16) for d, r in got.items()} == prints
    assert {d: r.component_id for d, r in got.items()} == slow_groups(prints)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(slow_groups(prints).values())


def test_documents_without_id_stay(spark):
    named, copied, single = (" ".join(f"{k}{i * i % 89}" for i in range(200)) for k in "abc")
    rows = [("x", None, named), ("x", 3, named), ("x", 5, named), ("x", None, copied), ("y", None, copied), ("x", None, single)]
    docs = spark.createDataFrame(rows, "source string, doc_id long, text string")
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in kept.collect()) == [(named, 3), (copied, None), (single, None)]


def test_links_equal_brute_force(spark):
    import random

    r = random.Random(1)
    values = {r.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for flips in range(1, 6):
            values.add(v ^ sum(1 << b for b in r.sample(range(64), flips)))
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed * 2], "fingerprint long")
    got = {(x.a, x.b) for x in fingerprint_links(prints).collect()}
    mask = 2**64 - 1
    want = {(a, b) for a in signed for b in signed if a < b and ((a & mask) ^ (b & mask)).bit_count() <= 3}
    assert got == want


@pytest.mark.parametrize("links", [[], [(1, 1)], [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 3)]])
def test_components(spark, links):
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    group = {x: x for pair in links for x in pair if pair[0] != pair[1]}
    for _ in range(50):
        for a, b in links:
            if a != b:
                group[a] = group[b] = min(group[a], group[b])
    assert got == group


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
