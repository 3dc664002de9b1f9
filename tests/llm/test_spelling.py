"""Spelling variants among small made-up vocabularies, compared with brute force."""

import random

import pytest

from nightjar.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def groups(counts, ratio=5):
    found = {}
    for word, n in counts.items():
        near = sorted((w for w in counts if one_edit(word, w)), key=lambda w: (-counts[w], w))
        found[word] = (near[0] if near and counts[near[0]] >= ratio * n else None, len(near))
    rows = {}
    for word, (form, near) in found.items():
        root = word
        while found[root][0]:
            root = found[root][0]
        rows[word] = (form, root, counts[word], near, counts.get(form))
    return rows


@pytest.mark.parametrize("at_once", [1 << 16, 7])
def test_variants_match_all_pairs(spark, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "SEARCHED_AT_ONCE", at_once)
    draw = random.Random(12)
    counts = {}
    while len(counts) < 900:
        word = "".join(draw.choices("abé", k=draw.randint(6, 9)))
        counts[word] = draw.choice([5, 6, 25, 30, 150, 900])
    long = "x" * 60
    counts |= {long: 5, long + "y": 25, "y" + long: 25, long[1:]: 5, long[:30] + "z" + long[31:]: 7}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("rarely",)] * 4 + [("short",)] * 9 + [(None,)]
    found = spelling.spelling_variants(spark.createDataFrame(rows, "word string")).collect()
    assert {r.word: r[1:] for r in found} == groups(counts) and len(found) == len(counts)


def test_words_of_odd_texts(spark):
    # Made-up texts: null, empty, without letters, with letters beyond A-Z, and a repeated row.
    docs = [(1, None, "x"), (2, "", "x"), (3, "12345678 -", "x"), (4, "ÀBCDEF don't abcdefg1hijklmn", "x"), (4, "ÀBCDEF don't abcdefg1hijklmn", "x"), (None, "letter", "x")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, word string")
    found = sorted((str(r.doc_id), r.word) for r in spelling.words_in(frame).collect())
    assert found == sorted([("4", "Àbcdef"), ("4", "abcdefg"), ("4", "hijklmn")] * 2 + [("None", "letter")])
    assert spelling.spelling_variants(spelling.words_in(frame.limit(0))).count() == 0
