"""Corpus jobs on small made-up rows, compared with brute force."""

import gzip
import hashlib
import io
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nightjar.llm import contamination, fingerprints, language, language_model, licences, packing, simhash, toxicity, warc, wordpieces
from nightjar.llm.components import components
from nightjar.llm.licence_texts import KNOWN_TEXTS
from nightjar.llm.tokens import ByteBpe

SCHEMA = "doc_id long, text string, score string, row string"
# Made-up rows: nulls, an empty text, a repeated row, equal texts, other letters and clashing column names.
ODD = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "x", "a"),
    (2, None, None, None),
    (3, "", "x", "a"),
    (4, "  \n ", "x", "a"),
    (5, "The quick brown fox jumps over the lazy dog near the old river bank today", "x", "a"),
    (5, "The quick brown fox jumps over the lazy dog near the old river bank today", "x", "a"),
    (None, "no id here", "x", "a"),
    (7, "Été à la plage 日本語 <|endoftext|> don't", "x", "a"),
    (8, "word " * 5000, "x", "a"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(10, 40)] + [(1, 100), (100, 2), (100, 3), (7, 7), (None, 1)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {n: 10 for n in range(10, 41)} | {n: 1 for n in (1, 2, 3, 100)}


@pytest.mark.parametrize("crowded", [256, 2])
def test_linked_fingerprints_match_all_pairs(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(3)
    values = {0, (1 << 64) - 1}
    for _ in range(25):
        centre = draw.getrandbits(64)
        values |= {centre ^ sum(1 << b for b in draw.sample(range(64), draw.randint(0, 4))) for _ in range(8)}
    signed = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    pairs = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), 3)
    wanted = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3}
    assert {(r.a, r.b) for r in pairs.collect()} == wanted and wanted


def test_near_copies_of_odd_rows(odd, empty):
    rows = Counter((r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(odd).collect())
    assert sum(rows.values()) == len(ODD)
    assert rows[5, 1] == 2 and rows[1, 1] == 1 and rows[3, 2] == rows[4, 2] == rows[2, 2] == 1
    assert simhash.near_duplicate_groups(empty).count() == 0


def test_plan_uses_every_piece_once_and_few_sequences():
    draw = random.Random(1)
    for _ in range(200):
        capacity = draw.choice([10, 64, 1024])
        counts = Counter(draw.randint(1, capacity) for _ in range(draw.randint(0, 400)))
        slots = packing.plan_sequences(counts, capacity)
        filled, placed = Counter(), Counter()
        for s in slots:
            placed[s.length] += s.count
            for n in range(s.count):
                assert filled[s.first_sequence + n] == s.offset
                filled[s.first_sequence + n] += s.length
        assert placed == counts and all(v <= capacity for v in filled.values())
        least = max(-(-sum(n * c for n, c in counts.items()) // capacity), sum(c for n, c in counts.items() if 2 * n > capacity))
        assert len(filled) <= 1.25 * least + 1


def test_packing_odd_rows(odd, empty, vocabulary):
    rows = packing.pack(odd, vocabulary, capacity=64).collect()
    per_sequence = {}
    for r in rows:
        per_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in per_sequence.values():
        ends = 0
        for offset, length in sorted(places):
            assert offset == ends
            ends += length
        assert ends <= 64
    total = sum(len(vocabulary.ids(text or "")) + 1 for _, text, *_ in ODD)
    assert sum(r.length for r in rows) == total
    assert packing.pack(empty, vocabulary).count() == 0


def test_token_ids_equal_those_of_the_files_own_library(vocabulary):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for _, text, *_ in ODD:
        assert vocabulary.ids(text or "").tolist() == own.encode(text or "", add_special_tokens=False).ids


def test_piece_counts_equal_longest_match():
    draw = random.Random(2)

    def longest_match(word, starting, continuing):
        count = at = 0
        while at < len(word):
            ends = [e for e in range(len(word), at, -1) if word[at:e] in (continuing if at else starting)]
            if not ends:
                return 1
            at, count = ends[0], count + 1
        return count

    for _ in range(500):
        pieces = [{"".join(draw.choices("abc", k=draw.randint(1, 4))) for _ in range(8)} for _ in range(2)]
        counter = wordpieces.PieceCounter(*pieces)
        for word in ("".join(draw.choices("abc", k=draw.randint(1, 9))) for _ in range(20)):
            assert counter.word(word) == longest_match(word, *pieces)


def test_piece_counts_of_odd_rows(odd, empty):
    counter = wordpieces.PieceCounter(["the", "d", "o", "g"], ["o", "g"])
    rows = {(r.doc_id, r.n_words) for r in wordpieces.token_counts(odd, counter).collect()}
    assert {(2, 0), (3, 0), (4, 0), (None, 3), (8, 5000), (1, 15)} <= rows
    assert wordpieces.token_counts(empty, counter).count() == 0


def test_alignment_score_is_the_best_of_all():
    draw = random.Random(4)

    def best(p, q):
        score, most = [[0] * (len(q) + 1) for _ in range(len(p) + 1)], 0
        for i, a in enumerate(p, 1):
            for j, b in enumerate(q, 1):
                same = contamination.MATCH if a == b else contamination.MISMATCH
                score[i][j] = max(0, score[i - 1][j - 1] + same, score[i - 1][j] - 1, score[i][j - 1] - 1)
                most = max(most, score[i][j])
        return most / 2 / len(q)

    for _ in range(500):
        p, q = ([draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(1, 10))] for _ in range(2))
        share, begin, end = contamination.align(p, q)
        assert share == best(p, q) == best(p[begin:end], q)


def test_leaks_exact_edited_and_none(spark, odd, empty):
    # A made-up test item, a copy with other punctuation, and one with words changed and one left out.
    item = "Which of the seven old bridges over the winding river was built by the monks of the northern abbey?"
    edited = item.replace("winding", "muddy").replace("seven ", "").replace("monks", "nuns")
    filler = " ".join(f"filler{n}" for n in range(300))
    docs = spark.createDataFrame(
        [(1, f"{filler} {item.upper()} {filler}"), (2, f"{edited} {filler}"), (3, filler), (4, "the old river"), (5, None)],
        "doc_id long, text string",
    )
    items = spark.createDataFrame([(9, item), (9, item), (10, None), (None, "a b c d"), (11, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in contamination.contaminated(docs, items).collect()}
    assert set(found) == {(1, 9), (2, 9)}
    assert found[1, 9].similarity == 1 and (found[1, 9].first_word, found[1, 9].end_word) == (300, 319)
    assert contamination.contaminated(empty, items).count() == contamination.contaminated(odd, items.limit(0)).count() == 0


def test_leaks_of_an_edit_that_is_commoner_than_the_item(spark):
    # A made-up test item of 20 words, and an edit with every fourth word replaced.
    item = [f"item{n}" for n in range(20)]
    edited = [f"other{n}" if n % 4 == 3 and n < 16 else word for n, word in enumerate(item)]
    rows = [(0, " ".join(item)), *((n, f"start{n} {' '.join(edited)} end{n}") for n in range(1, 31)), (99, "item0 item1 item2 and more")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: r.similarity for r in contamination.contaminated(docs, items).collect()}
    assert found == {0: 1.0} | {n: 0.7 for n in range(1, 31)}


def _texts(words, count, seed):
    draw = random.Random(seed)
    return [" ".join(draw.choices(words, k=draw.randint(5, 60))) for _ in range(count)]


def test_language_on_unseen_texts(spark, odd):
    words = {"aa": ["the", "and", "house", "with", "thing"], "bb": ["der", "und", "haus", "mit", "ding", "über"]}
    train = [(t, lang) for lang in words for t in _texts(words[lang], 150, 1)]
    network = language.fit([t for t, _ in train], [lang for _, lang in train])
    unseen = [(t, lang) for lang in words for t in _texts(words[lang], 50, 2)]
    right = [found[0] == lang for found, (_, lang) in zip(network.identify([t for t, _ in unseen]), unseen)]
    assert np.mean(right) > 0.97
    rows = odd.select("doc_id", language.language(F.col("text"), network).alias("found")).collect()
    assert {r.doc_id for r in rows if r.found.lang == "und"} == {2, 3, 4}
    nothing = language.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r.found.lang for r in odd.select(language.language(F.col("text"), nothing).alias("found")).collect()} == {"und"}


def test_toxicity_on_unseen_texts(spark, odd):
    plain = [f"word{n}" for n in range(60)]
    clean, rude = _texts(plain, 400, 1), [f"{t} nastyword" for t in _texts(plain, 120, 2)]  # a made-up insult
    rude[:3] = [f"{' '.join(_texts(plain, 400, 3))} {t}" for t in rude[:3]]  # the insult comes late in a long text
    learned = [(n, t, int(n >= 300)) for n, t in enumerate(clean[:300] + rude[:90])]
    table = spark.createDataFrame(learned, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.select("doc_id", "toxic"))
    assert np.mean([model.score(t) < 0.3 for t in clean[300:]]) > 0.97
    assert np.mean([model.score(t) >= 0.3 for t in rude[90:]]) > 0.97
    scores = [r[0] for r in odd.select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    late = toxicity.train(table.where("doc_id < 303").drop("toxic"), table.select("doc_id", "toxic"))
    assert any("nasty" in t for t in rude[:3]) and late.score(rude[100]) > late.score(clean[350])
    unlabelled = toxicity.train(odd, spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= unlabelled.score("x") <= 1


def test_text_probabilities(odd, empty):
    training = odd.where("doc_id < 8")
    rows = language_model.score_texts(odd, training).collect()
    counts = Counter(w for i, text, *_ in ODD if i and i < 8 for w in language_model.tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    wanted = Counter()
    for i, text, *_ in ODD:
        words = language_model.tokens(text)
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        wanted[i, len(words), sum(counts[w] > 0 for w in words), total, round(base, 6)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in rows) == wanted
    assert all(r.score < 0 for r in rows)
    assert language_model.score_texts(empty, training).count() == 0
    assert language_model.score_texts(odd, empty).count() == len(ODD)


def test_text_probabilities_learn_from_whole_texts(spark):
    # Made-up texts whose second part, far behind the start, has an order of its own.
    rows = [(n, "same " * 1200 + "left right up down " * 500) for n in range(60)]
    training = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    unseen = spark.createDataFrame([(1, "left right up down " * 50)], "doc_id long, text string")
    row = language_model.score_texts(unseen, training).first()
    assert row.score / row.n_tokens > -0.15


def test_text_probabilities_learn_each_text_once(spark):
    class Tally:
        """Stands in for the model and counts the tokens that it is given."""

        learned, rounds = 0, ()

        def train(self, texts, epochs, rate):
            self.learned += epochs * sum(map(len, texts))

        def flat(self):
            return np.array([self.learned], np.float32)

        def set_flat(self, weights):
            self.rounds += (round(weights[0]),)

    texts = [f"word{n} " * (n + 1) for n in range(40)]
    training = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    vocabulary, tally = spark.sparkContext.broadcast(language_model.Vocabulary([], [])), Tally()
    language_model.train_on_all(training, vocabulary, tally)
    assert len(tally.rounds) == len(language_model.RATES)
    assert sum(tally.rounds) == sum(len(language_model.tokens(t)) for t in texts)


def test_class_probabilities_sum_to_one():
    model = language_model.LogBilinearModel(np.array([5.0, 3.0, 2.0]))
    model.train([np.array([0, 1, 2, 0, 1])] * 20, epochs=2, batch=16, noise=8)
    ends = [model.log_probabilities([np.array([0, 1, n])])[-1] for n in range(3)]
    assert sum(10**x for x in ends) == pytest.approx(1, abs=1e-5)


def test_licences(spark, odd, empty):
    mit = KNOWN_TEXTS[0][1]
    changed = "The MIT Licence (MIT)\n\nCopyright (c) 2020 Somebody\n\n" + mit.replace("\n", " ").replace("sublicense", "sub-license").upper()
    docs = [(1, changed), (2, "Some story.\nLicenced under the Apache licence, version 2.0\nMore."), (3, mit + " But not for you."), (4, "©")]
    known = licences.known_licences(spark)
    found = {r.doc_id: r for r in licences.licence_scan(spark.createDataFrame(docs, "doc_id long, text string"), known).collect()}
    assert (found[1].licence, found[2].licence, found[3].licence, found[4].digest) == ("MIT", None, None, None)
    assert found[2].notices == ["Apache-2.0"] and found[3].notices == []
    rows = licences.licence_scan(odd, known).collect()
    assert len(rows) == len(ODD) and {r.doc_id for r in rows if r.digest is None} == {2, 3, 4}
    assert licences.licence_scan(empty, known).count() == 0


def test_long_licences_and_wrapped_notices(spark):
    long = {n: name for n, name in enumerate(["Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "MPL-2.0", "CC0-1.0"])}
    whole = {name: max((t for n, t in KNOWN_TEXTS if n == name), key=len) for name in long.values()}
    assert all(len(t) > 5000 for t in whole.values())
    # A made-up source file with a notice in its head.
    notice = """/* A program.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 */ int main;"""
    docs = [(n, whole[name].replace("\n", "\r\n")) for n, name in long.items()] + [(50, notice)]
    rows = licences.licence_scan(spark.createDataFrame(docs, "doc_id long, text string"), licences.known_licences(spark)).collect()
    assert {r.doc_id: r.licence for r in rows} == long | {50: None}
    assert next(r.notices for r in rows if r.doc_id == 50) == ["GPL-3.0-or-later"]


def test_loser_tree_equals_sorting():
    draw = random.Random(5)
    row = lambda: (draw.choice("abc"), draw.choice([None, "x", "y"]), draw.choice([None, 1, 2]), *[0] * 5, "f", draw.randint(0, 9))
    for _ in range(300):
        runs = [sorted((row() for _ in range(draw.randint(0, 6))), key=warc.order_of) for _ in range(draw.randint(0, 7))]
        assert list(warc.merge_runs(runs)) == sorted((r for run in runs for r in run), key=warc.order_of)


def test_archives_round_trip(spark, workdir):
    long, other = "ä\r\n\r\nWARC/1.1\r\n" * 100, "b" * 1000
    pages = [(1, "http://b.example/x", long), (5, "http://a.example/", long), (3, None, long), (4, "http://a.example/", "short"),
             (6, "http://a.example/", "short"), (7, "http://a.example/", None), (8, "http://a.example/?q", other), (None, "c", other)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("captured_at", F.timestamp_seconds(F.lit(0)))
    rows = warc.archived(frame, path=f"{workdir}/archives").collect()
    assert [warc.order_of(tuple(r)) for r in rows] == sorted(warc.order_of(tuple(r)) for r in rows)
    texts = {p: (h or "").encode() for p, _, h in pages}
    found = {r.page_id: r for r in rows}
    assert {p: (r.payload_bytes, r.payload_digest) for p, r in found.items()} == {
        p: (len(t), hashlib.sha1(t).hexdigest()) for p, t in texts.items()
    }
    assert {p: r.refers_to for p, r in found.items() if r.record_type == "revisit"} == {1: 5, 3: 5, None: 8}
    archive = next(f for f in os.listdir(f"{workdir}/archives") if f.endswith(".gz"))
    with gzip.open(f"{workdir}/archives/{archive}") as stream:
        assert stream.readline() == b"WARC/1.1\r\n"
    assert warc.archived(frame.limit(0)).count() == 0


def test_damaged_archive_is_refused():
    record = b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort"  # made up: the block is cut
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record)))


def test_fingerprints_estimate_similarity(spark, odd, empty):
    draw = random.Random(6)
    # Neighbours share half their words. Words shared by all would give all the same chance error.
    docs = [(n, " ".join(draw.choices([f"w{k}" for k in range(20 * n, 20 * n + 40)], k=80))) for n in range(2000, 2300)]
    rows = {r.doc_id: r for r in fingerprints.fingerprints(spark.createDataFrame(docs, "doc_id long, text string")).collect()}

    def similarity(a, b):
        one, other = (Counter({w: len(w) * n for w, n in Counter(re.findall(r"\S+", t)).items()}) for t in (a, b))
        return sum((one & other).values()) / sum((one | other).values())

    errors = []
    for n, (doc_id, text) in enumerate(docs):
        following, half = docs[(n + 1) % len(docs)][1], len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert rows[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest() and rows[doc_id].n_chars == len(text)
        errors += [rows[doc_id].near_edited - similarity(text, edited), rows[doc_id].near_next - similarity(text, following)]
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.065
    # Widely spaced ids: each row has a bucket of its own, and the next text is still the next id's.
    spaced = [(n * 10**15 - 10**17, text) for n, (_, text) in enumerate(docs)]
    shuffled = spark.createDataFrame(draw.sample(spaced, len(spaced)), "doc_id long, text string")
    following = {r.doc_id: r.next_text for r in fingerprints.with_next(shuffled).where("not guest").collect()}
    assert following == {doc_id: spaced[(n + 1) % len(spaced)][1] for n, (doc_id, _) in enumerate(spaced)}
    found = fingerprints.fingerprints(odd).collect()
    assert len(found) == len(ODD) and len({r.fingerprint for r in found if r.doc_id in (1, 5)}) == 1
    assert fingerprints.fingerprints(empty).count() == 0
