"""Personal data in made-up texts. All people, numbers and credentials are invented."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightjar.llm import personal_data as personal

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


@pytest.fixture(scope="module")
def field():
    return personal.train()


def plain_spans(text):
    """The patterns as they are written, matched from left to right."""
    found = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match.group())
            total = sum(sum(divmod(int(d) * (1 + n % 2), 10)) for n, d in enumerate(reversed(digits)))
            if {
                "email": True,
                "ip": all(int(p) <= 255 for p in match.group().split(".")) if kind == "ip" else True,
                "card": 12 <= len(digits) <= 19 and total % 10 == 0,
                "phone": 9 <= len(digits) <= 15,
            }[kind]:
                found.append((kind, *match.span()))
    return sorted(found, key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_patterns_equal_their_definition():
    draw = random.Random(11)
    parts = ["a@b.c", "a.b+c@d-e.f.g", "@", ".", "+", "-", " ", "1", "255", "256", "12.3.4.5", "0001.2.3.4", "4111 1111 1111 1111", "4242-4242", "+1 (555)", "5550100", "é", "x_y%", "\n", "("]
    seen = set()
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 9)))
        assert personal.pattern_spans(text) == plain_spans(text), text
        seen |= {s[0] for s in personal.pattern_spans(text)}
    assert seen == set(PATTERNS)


def test_patterns_take_linear_time():
    for piece in ("a", "1", "1.", "+", "@", "a@", "1 ", "+1 ", "("):
        assert isinstance(personal.pattern_spans(piece * 200_000), list)


def test_labels_are_the_best_of_all(field):
    """The sequence found scores as much as the best one of a plain Viterbi search."""
    draw = random.Random(5)
    vocabulary = " ".join(personal._targets(line)[0] for line in personal.labelled_lines()).split()
    for _ in range(60):
        text = "\n".join(" ".join(draw.choices(vocabulary, k=draw.randint(1, 12))) for _ in range(4))
        words = personal.Words(text)
        scores, labels = field.scores(words).astype(float), field.labels(words)
        total, best = 0.0, None
        for n, line_start in enumerate(words.line_start):
            total += scores[n, labels[n]] + (0 if line_start else field.steps[labels[n - 1], labels[n]])
            ahead = 0 if best is None else best.max() if line_start else (best[:, None] + field.steps).max(axis=0)
            best = ahead + scores[n]
        assert total == pytest.approx(best.max(), abs=1e-2)


def test_finds_what_patterns_miss(field):
    text = "Tel. (212) 555-0166, or pay with 4242424242424242 4111111111111111 and\npassword=0f1e2d3c4b5a697887 for Mrs. Greta Moss."
    found = [(kind, text[start:end]) for kind, start, end in field.spans([text])[0]]
    assert found == [("phone", "(212) 555-0166"), ("card", "4242424242424242"), ("card", "4111111111111111"), ("secret", "0f1e2d3c4b5a697887"), ("name", "Greta Moss")]


def test_unseen_numbers_among_unseen_words(field):
    draw = random.Random(3)
    word = lambda: "".join(draw.choices("abdeilnorstu", k=draw.randint(2, 9)))
    digits = lambda n: "".join(draw.choices("0123456789", k=n))
    forms = [
        lambda: ("secret", "password=", "".join(draw.choices("0123456789abcdef", k=18))),
        lambda: ("secret", 'token = "', "".join(draw.choices("0123456789abcdef", k=40))),
        lambda: ("phone", "Tel. ", f"({digits(3)}) 555-{digits(4)}"),
        lambda: ("phone", "call ", f"{digits(3)}-555-{digits(4)}"),
    ]
    texts, wanted = [], []
    for n in range(800):
        ahead, behind = " ".join(word() for _ in range(20)).capitalize() + ". ", " ".join(word() for _ in range(20))
        kind, lead, value = forms[n % 4]() if n < 400 else ("", "", "")
        texts.append(f"{ahead}{lead}{value} {behind}.")
        start = len(ahead) + len(lead)
        wanted.append([(kind, start, start + len(value))] if kind else [])
    found = field.spans(texts)
    assert np.mean([f == w for f, w in zip(found[:400], wanted)]) > 0.9
    assert not any(found[400:])


def test_long_texts_keep_their_places(field, monkeypatch):
    texts = ["ÀÉ words here. " * 900 + "password=0f1e2d3c4b5a697887", "", "x" * 5000, "Mrs. Greta Moss \N{GRINNING FACE} password=0f1e2d3c4b5a697887"]
    whole = field.spans(texts)
    monkeypatch.setattr(personal, "CHARACTERS_AT_ONCE", 1000)
    assert field.spans(texts) == whole and [len(s) for s in whole] == [1, 0, 0, 2]
    assert texts[0][slice(*whole[0][0][1:])] == texts[3][slice(*whole[3][1][1:])] == "0f1e2d3c4b5a697887"


def test_column_of_odd_rows(spark, field):
    rows = [(1, None), (2, ""), (3, "a@b.example and a@b.example"), (3, "a@b.example and a@b.example"), (None, "1.2.3.4 Dr. Ada Reed")]
    frame = spark.createDataFrame(rows, "found long, text string")
    read = lambda frame: frame.select("found", personal.personal_data(F.col("text"), field).alias("data")).collect()
    assert sorted((str(r.found), len(r.data.patterns), len(r.data.learned)) for r in read(frame)) == [("1", 0, 0), ("2", 0, 0), ("3", 2, 0), ("3", 2, 0), ("None", 1, 1)]
    assert read(frame.limit(0)) == []
