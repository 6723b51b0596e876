"""Personal data: patterns against plain regular expressions, model spans on made-up lines. All data here is made up."""

import random
import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tarmac.llm.personal_data import LONGEST, _example, find_personal_data, luhn, model_spans, pattern_spans, train_span_field


@pytest.fixture(scope="module")
def field():
    return train_span_field()


def plain_spans(text):
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15),
    }
    return [(k, *m.span()) for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


@settings(max_examples=1500, deadline=None)
@given(st.text(alphabet="ab@._-+ 0124(é", max_size=40) | st.text(alphabet="04 -.+", min_size=13, max_size=40))
def test_patterns_equal_plain_expressions(text):
    assert pattern_spans(text) == plain_spans(text)


def test_model_on_new_lines(field):
    r, right, found, wanted = random.Random(99), 0, 0, 0
    for _ in range(300):
        text, words, gold = _example(r)
        got = field.best(text, words)
        right, found, wanted = right + len(set(got) & set(gold)), found + len(got), wanted + len(gold)
    assert right / found > 0.95 and right / wanted > 0.95


def test_spans_that_patterns_miss(field):
    text = 'Call (212) 555-0134 now. The token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b", year 2021, about 35 of 1200 cases, GNU version 3.'
    assert [(k, text[a:b]) for k, a, b in model_spans(text, field)] == [("phone", "(212) 555-0134"), ("secret", "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b")]


def test_spelled_out_addresses_without_digits(field):
    for address in ("anna at example dot com", "anna [at] example [dot] org"):
        text = f"{'some words about the weather ' * 5}and then {address}, {'more words on the weather ' * 5}"
        assert [(k, text[a:b]) for k, a, b in model_spans(text, field)] == [("email", address)]


def test_long_secrets(field):
    key = "".join(random.Random(2).choices("0123456789abcdef", k=700))
    text = f'The token = "{key}" is new.'
    assert [(k, text[a:b]) for k, a, b in model_spans(text, field)] == [("secret", key)]


def test_best_division_of_short_lines(field):
    r = random.Random(12)
    for _ in range(60):
        text, words, _ = _example(r)
        words = words[:4]
        score, n = field.scores(text, words), len(words)

        def worth(spans):
            labels = {a: (b, label) for a, b, label in spans}
            total, i, last = 0.0, 0, 0
            while i < n:
                end, label = labels.get(i, (i + 1, 0))
                total += field.moves[last, label] + score[i, end - i - 1, label]
                i, last = end, label
            return total

        ways = []
        for cuts in product([False, True], repeat=n - 1):
            edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), n]
            parts = [(a, b) for a, b in zip(edges, edges[1:]) if b - a <= LONGEST]
            for labels in product(range(len(field.moves)), repeat=len(parts)):
                if all(label or b - a == 1 for (a, b), label in zip(parts, labels)):
                    ways.append(worth([(a, b, label) for (a, b), label in zip(parts, labels) if label]))
        assert worth(field.best(text, words)) == pytest.approx(np.max(ways))


def test_digits_of_other_scripts(field):
    for text in ("see 1.2.3.\u00b2", "call \u0661\u0662\u0663.1.2.3 now", "\u00b2\u00b2 7 \u2460.\u2461.\u2462.\u2463"):
        assert pattern_spans(text) == plain_spans(text)
        model_spans(text, field)


def test_plain_words_are_no_addresses(field):
    r = random.Random(4)
    word = lambda: "".join(r.choices("abcdefghijklmnoprstuvwz", k=r.randint(1, 9)))
    for _ in range(300):
        text = " ".join(r.choice([word(), word(), "|", str(r.randint(0, 99)), "at", f"{word()}."]) for _ in range(30))
        for kind, a, b in model_spans(text, field):
            assert text[a:b] == text[a:b].strip() and (kind != "email" or " at " in text[a:b])


def test_many_at_signs_take_linear_time():
    began = time.process_time()
    assert pattern_spans("@" * 400_000 + " a@b.de") == [("email", 400_001, 400_007)]
    assert time.process_time() - began < 5


def test_documents(spark, field):
    texts = ["", None, "é a.b@c.de, +1 (212) 555-0134 (212) 555-0199", "7" * 300_000 + " " + "a" * 300_000 + "@", "1 " * 20_000]
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r for r in find_personal_data(df, field).collect()}
    assert [tuple(s) for s in got[2].base] == plain_spans(texts[2])
    assert [tuple(s) for s in got[2].spans] == [("email", 2, 10), ("phone", 12, 29), ("phone", 30, 44)]
    assert not got[0].spans and not got[1].spans and not got[3].base and not got[4].spans
    assert find_personal_data(df.limit(0), field).count() == 0
