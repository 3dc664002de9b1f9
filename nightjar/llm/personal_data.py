"""Personal data in texts: what fixed patterns find, and what a learned model adds.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers in their usual forms. A linear-chain conditional random field finds
other forms of these, names and credentials. It reads words by their shape
(``Aa``, ``999-9999``), by a few known words and by their neighbours, and gives
each word a label; the best sequence of labels is found by the Viterbi algorithm.

The field is trained on a small labelled table, ``labelled/personal_data.txt``,
in which all people, numbers and credentials are made up.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

KINDS = ("email", "ip", "card", "phone", "name", "secret")
# Numbers may follow each other directly, so their first word has a label of its own.
LABELS = ("", "email", "ip", "card", "phone", "name", "secret", "first card", "first phone")
CHARACTERS_AT_ONCE = 1 << 17
SLOT_BITS = 20
LONGEST_SPAN = 200
UNKNOWN_WEIGHT = 5

_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NO_LOCAL_PART = re.compile(r"[^A-Za-z0-9._%+-]")
_SPELT_ADDRESS = re.compile(r"\Wat\W.*\Wdot\W", re.DOTALL)
_SENTENCE_END = re.compile(r"(?:^|[.!?])\W*$")
_TITLE = re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.\s*$")
_MARKED = re.compile(r"\{(\w+)\|([^}]*)\}")

Span = tuple[str, int, int]


def is_card_number(digits: str) -> bool:
    """Whether 12 to 19 digits pass the Luhn check."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = [2 * int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``; looking back from it takes no longer than the text is."""
    end = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and not _NO_LOCAL_PART.match(text, start - 1):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, by start and kind. Matches of one kind don't overlap."""
    found = [("email", *span) for span in _emails(text)]
    for match in _IP.finditer(text):
        if all(int(part[-4:]) <= 255 and not part[:-4].strip("0") for part in match.group().split(".")):
            found.append(("ip", *match.span()))
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 12 and is_card_number(_digits(match.group())):
            found.append(("card", *match.span()))
    if "+" in text:
        for match in _PHONE.finditer(text):
            if 9 <= len(_digits(match.group())) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _character_classes() -> np.ndarray:
    """0 for characters between words, 1 to 3 for letters and digits, and a number for each sign in words."""
    classes = np.zeros(1 << 16, np.uint8)
    for code in range(1 << 16):
        letter = chr(code)
        if letter.isalpha():
            classes[code] = 2 if letter.isupper() else 1
    classes[48:58] = 3
    for number, sign in enumerate("@_+.-:/'", 4):
        classes[ord(sign)] = number
    return classes


_CLASSES = _character_classes()
_FIRST_JOINER = 7  # from the full stop on, signs count only between letters or digits
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int) -> np.ndarray:
    return np.multiply.accumulate(np.append(np.uint64(1), np.full(2 * CHARACTERS_AT_ONCE + 2, base, np.uint64)))


_POWERS, _INVERSE_POWERS = _powers(_BASE), _powers(_INVERSE)


class Words:
    """The words of a text and what the model sees of them.

    ``start`` and ``end``; ``line_start``: whether a word is the first of its
    line; ``features``: a row of hashed features for each word.
    """

    def __init__(self, text: str):
        codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        classes = _CLASSES[np.minimum(codes, (1 << 16) - 1)]
        classes[codes >= 1 << 16] = 1
        solid = (classes >= 1) & (classes <= 3)
        inner = np.zeros(len(codes), bool)
        inner[1:-1] = solid[:-2] & solid[2:]
        classes[(classes >= _FIRST_JOINER) & ~inner] = 0
        bounds = np.flatnonzero(np.diff(classes > 0, prepend=False, append=False))
        self.start, self.end = bounds[::2], bounds[1::2]
        lines = np.cumsum(codes == 10)[self.start] if len(codes) else np.empty(0, np.int64)
        self.line_start = np.diff(lines, prepend=-1) != 0
        if not len(self.start):
            self.features = np.empty((0, len(FEATURES)), np.uint32)
            return
        lowered = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
        lowered[classes == 3] = 48
        shape = self._hashed(classes, self.start, self.end)
        word = self._hashed(lowered, self.start, self.end)
        changes = np.diff(classes, prepend=0) != 0
        at = np.append(np.cumsum(changes) - changes, changes.sum())
        outline = self._hashed(classes[changes], at[self.start], at[self.end])
        numbers = np.append(0, np.cumsum(classes == 3))
        digits = numbers[self.end] - numbers[self.start]
        size, parts = self.end - self.start, at[self.end] - at[self.start]
        before = np.where(self.start > 0, codes[self.start - 1], 10).astype(np.uint64)
        after = np.append(codes, 10)[self.end].astype(np.uint64)
        mixed = np.minimum(size, 20) // 4 * 100 + np.minimum(digits, 17) * 1000 + np.minimum(parts, 7)
        columns = {"shape": shape, "word": word, "outline": outline, "digits": digits, "mixed": mixed, "before": before, "after": after}
        columns["head"] = self._hashed(lowered, self.start, np.minimum(self.start + 4, self.end)) * (size > 8)
        columns["blend"] = np.minimum(size, 24) // 6 * 4 + (parts > 3) * 2 + (digits > 0)
        columns["signs"] = before * np.uint64(1 << 21) + after
        self.features = np.empty((len(size), len(FEATURES)), np.uint32)
        for number, (name, step) in enumerate(FEATURES):
            column = np.zeros(len(size), np.uint64)
            source = columns[name].astype(np.uint64)
            if step == 0:
                column = source + np.uint64(1)
            elif step < 0:
                column[-step:] = source[:step] + np.uint64(1)
            else:
                column[:-step] = source[step:] + np.uint64(1)
            mixed_up = (column + np.uint64(number << 40)) * np.uint64(_BASE)
            self.features[:, number] = (mixed_up ^ (mixed_up >> np.uint64(29))) * np.uint64(_BASE) >> np.uint64(32)

    @staticmethod
    def _hashed(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A hash of the values from each start to its end, from running sums."""
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _POWERS[: len(values)], out=sums[1:])
        return (sums[end] - sums[start]) * _INVERSE_POWERS[start]


# What is seen of a word, and at which distance from it.
FEATURES = (
    ("shape", 0), ("outline", 0), ("word", 0), ("digits", 0), ("mixed", 0), ("signs", 0), ("before", 0), ("after", 0),
    ("word", -1), ("word", -2), ("word", 1), ("outline", -1), ("outline", 1), ("after", -1),
    ("head", 0), ("blend", 0),
)


class RandomField:
    """``keys``: the known features, sorted; ``weights``: a row for each, and a
    last one for unknown features, by label; ``steps``: from label to label."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.weights = np.zeros((len(keys) + 1, len(LABELS)), np.float32)
        self.steps = np.zeros((len(LABELS), len(LABELS)), np.float32)
        self._slots: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_slots": None}

    def rows(self, features: np.ndarray) -> np.ndarray:
        """The number of each feature among the known ones, or the last row's."""
        if self._slots is None:
            # A table finds the first known feature of a slot; the few that share one are searched for.
            self._slots = np.searchsorted(self.keys, np.arange((1 << SLOT_BITS) + 1, dtype=np.uint64) << np.uint64(32 - SLOT_BITS)).astype(np.int32)
        slot = features >> np.uint32(32 - SLOT_BITS)
        found, last = self._slots[slot], self._slots[slot + 1]
        rows = np.full(features.shape, len(self.keys), np.int32)
        while (open_ := found < last).any():
            same = open_ & (self.keys[np.minimum(found, len(self.keys) - 1)] == features)
            rows[same] = found[same]
            found = found + 1
        return rows

    def scores(self, words: Words) -> np.ndarray:
        """How well each label fits each word by itself."""
        total = np.zeros((len(words.start), len(LABELS)), np.float32)
        for column in self.rows(words.features).T:
            total += self.weights[column]
        return total

    def labels(self, words: Words) -> np.ndarray:
        """The best sequence of labels of each line.

        A word that fits no label so much better than none that its neighbours
        could make up for it has none in every best sequence, so lines are cut
        there; what is left between are short runs, solved all at once.
        """
        scores = self.scores(words)
        s = self.steps
        gain = max((s[:, [y]] + s[[y], :] - s[:, [0]] - s[[0], :]).max() for y in range(1, len(LABELS)))
        gain = max(gain, (s[1:] - s[0]).max(), (s[:, 1:] - s[:, [0]]).max(), 0)
        found = np.zeros(len(scores), np.int64)
        unsure = scores[:, 0] - scores[:, 1:].max(axis=1) <= gain if len(scores) else np.empty(0, bool)
        places = np.flatnonzero(unsure)
        if not len(places):
            return found
        # A run goes on from the word before, which is plain, unless a line begins.
        begins = np.flatnonzero((np.diff(places, prepend=-2) != 1) | words.line_start[places])
        first, sizes = places[begins], np.diff(np.append(begins, len(places)))
        order = np.argsort(-sizes, kind="stable")
        first, sizes = first[order], sizes[order]
        best = scores[first] + np.where(words.line_start[first], 0, 1)[:, None] * s[0]
        origins = []
        for step in range(1, sizes[0]):
            active = np.searchsorted(-sizes, -step, side="left")  # runs longer than this step come first
            paths = best[:active, :, None] + s
            origin = paths.argmax(axis=1)
            origins.append(origin)
            best[:active] = np.take_along_axis(paths, origin[:, None], 1)[:, 0] + scores[first[:active] + step]
        last = first + sizes
        ends_line = (last == len(scores)) | words.line_start[np.minimum(last, len(scores) - 1)]
        label = (best + np.where(ends_line, 0, 1)[:, None] * s[:, 0]).argmax(axis=1)
        for step in range(sizes[0] - 1, -1, -1):
            active = np.searchsorted(-sizes, -step, side="left")
            found[first[:active] + step] = label[:active]
            if step:
                label[:active] = origins[step - 1][np.arange(active), label[:active]]
        return found

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """What the field finds in each text, in order."""
        found: list[list[Span]] = [[] for _ in texts]
        for joined, pieces in _joined(texts):
            words = Words(joined)
            labels = self.labels(words)
            kinds = np.where(labels > len(KINDS), labels - 4, labels)
            goes_on = np.zeros(len(labels) + 1, bool)
            goes_on[1:-1] = (kinds[1:] == kinds[:-1]) & (labels[1:] <= len(KINDS)) & ~words.line_start[1:]
            first = np.flatnonzero((kinds > 0) & ~goes_on[:-1])
            stops = np.flatnonzero(~goes_on)
            last = stops[np.searchsorted(stops, first, side="right")] - 1
            begins = [begin for begin, _, _ in pieces]
            for at, kind, end in zip(words.start[first].tolist(), kinds[first].tolist(), words.end[last].tolist()):
                begin, number, offset = pieces[bisect_right(begins, at) - 1]
                kind = KINDS[kind - 1]
                if kind == "phone" and joined[at - 1 : at] == "(" and ")" in joined[at:end]:
                    at -= 1
                if _is_plausible(joined, kind, at, end):
                    found[number].append((kind, at - begin + offset, end - begin + offset))
        return found


def _joined(texts: list[str]) -> Iterator[tuple[str, list[tuple[int, int, int]]]]:
    """Texts joined as lines, with the begin, number and offset of each piece.

    Texts are cut behind a line; a line longer than ``CHARACTERS_AT_ONCE`` is cut
    at a blank, or anywhere if it has none.
    """
    parts, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        begin = 0
        while begin < len(text):
            end = begin + CHARACTERS_AT_ONCE
            if end < len(text):
                cut = max(text.rfind("\n", begin, end), 0) or max(text.rfind(" ", begin, end), 0)
                end = cut + 1 if cut > begin else end
            pieces.append((size, number, begin))
            parts.append(text[begin:end])
            size += len(parts[-1]) + 1
            begin = end
            if size >= CHARACTERS_AT_ONCE:
                yield "\n".join(parts), pieces
                parts, pieces, size = [], [], 0
    if parts:
        yield "\n".join(parts), pieces


def _is_plausible(text: str, kind: str, start: int, end: int) -> bool:
    """Cards must pass the check of their digits, phone numbers have 7 to 15
    digits and e-mail addresses a sign or word for the ``@``. Names have 4 words at
    most and don't begin a sentence."""
    if end - start > LONGEST_SPAN:
        return False
    found = text[start:end]
    if kind == "card":
        return is_card_number(_digits(found))
    if kind == "phone":
        return 7 <= len(_digits(found)) <= 15
    if kind == "email":
        return "@" in found or bool(_SPELT_ADDRESS.search(found))
    if kind == "name":
        words, before = found.split(), text[max(start - 12, 0) : start]
        return len(set(words)) == len(words) <= 4 and not (_SENTENCE_END.search(before) and not _TITLE.search(before))
    return True


def labelled_lines() -> list[str]:
    """The labelled table: lines with ``{kind|text}`` around what is personal."""
    return resources.files(__package__).joinpath("labelled/personal_data.txt").read_text("utf-8").splitlines()


def _targets(line: str) -> tuple[str, list[Span]]:
    """A line without its marks, and the marked spans."""
    text, spans, at = "", [], 0
    for match in _MARKED.finditer(line):
        text += line[at : match.start()]
        spans.append((match.group(1), len(text), len(text) + len(match.group(2))))
        text, at = text + match.group(2), match.end()
    return text + line[at:], spans


def _hidden_words(rows: np.ndarray, wanted: np.ndarray, unknown: int) -> np.ndarray:
    """The lines with words that the field does not know: personal words, since
    others will differ, and all words of lines without any."""
    hidden, plain = rows.copy(), ~wanted.any(axis=1)
    for number, (name, step) in enumerate(FEATURES):
        if name == "word":
            meant = np.roll(wanted, -step, axis=1) > 0
            hidden[:, :, number][meant | plain[:, None]] = unknown
    return hidden


def train(lines: list[str] | None = None, rounds: int = 120, rate: float = 0.1, penalty: float = 0.005) -> RandomField:
    """Fit a field to labelled lines by the likelihood of their labels, with Adam."""
    examples = [_targets(line) for line in (labelled_lines() if lines is None else lines)]
    seen = [Words(text) for text, _ in examples]
    longest, count = max(len(w.start) for w in seen), len(LABELS)
    field = RandomField(np.unique(np.concatenate([w.features.ravel() for w in seen])).astype(np.uint32))
    rows = np.full((len(seen), longest, len(FEATURES)), len(field.keys), np.int64)
    wanted = np.zeros((len(seen), longest), np.int64)
    known = np.zeros((len(seen), longest), bool)
    for n, (words, (_, spans)) in enumerate(zip(seen, examples)):
        rows[n, : len(words.start)] = field.rows(words.features)
        known[n, : len(words.start)] = True
        for kind, start, end in spans:
            inside = np.flatnonzero((words.start >= start) & (words.end <= end))
            wanted[n, inside] = LABELS.index(kind)
            if f"first {kind}" in LABELS:
                wanted[n, inside[:1]] = LABELS.index(f"first {kind}")
    # Most texts consist of unknown words, so plain lines of such words count for more.
    weight = np.concatenate([np.ones(len(rows)), np.where(wanted.any(axis=1), 1, UNKNOWN_WEIGHT)])
    rows = np.concatenate([rows, _hidden_words(rows, wanted, len(field.keys))])
    wanted, known = np.concatenate([wanted, wanted]), np.concatenate([known, known])
    target = np.eye(count)[wanted] * known[:, :, None]
    pairs = known[:, 1:, None, None] * (np.eye(count)[wanted[:, :-1], :, None] * np.eye(count)[wanted[:, 1:]][:, :, None])
    values = [field.weights.astype(float), field.steps.astype(float)]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    for step in range(1, rounds + 1):
        weights, steps = values
        scores = weights[rows].sum(axis=2)
        ahead, back = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            reached = np.logaddexp.reduce(ahead[:, t - 1, :, None] + steps, axis=1) + scores[:, t]
            ahead[:, t] = np.where(known[:, t, None], reached, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            left = np.logaddexp.reduce(steps + (scores[:, t + 1] + back[:, t + 1])[:, None, :], axis=2)
            back[:, t] = np.where(known[:, t + 1, None], left, 0)
        whole = np.logaddexp.reduce(ahead[:, -1], axis=1)
        expected = np.exp(ahead + back - whole[:, None, None]) * known[:, :, None]
        both = ahead[:, :-1, :, None] + steps + (scores[:, 1:] + back[:, 1:])[:, :, None, :] - whole[:, None, None, None]
        slopes = [np.zeros_like(weights), (np.exp(np.where(known[:, 1:, None, None], both, -np.inf)) - pairs).sum(axis=1)]
        slopes[1] = np.tensordot(weight, slopes[1], 1)
        difference = np.repeat((weight[:, None, None] * (expected - target))[:, :, None, :], len(FEATURES), axis=2)
        np.add.at(slopes[0], rows.ravel(), difference.reshape(-1, count))
        for value, slope, (mean, square) in zip(values, slopes, moments):
            slope += penalty * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        values[0][-1] = 0
    field.weights, field.steps = (v.astype(np.float32) for v in values)
    return field


_SPANS = T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.LongType()).add("end", T.LongType()))
FOUND = T.StructType().add("patterns", _SPANS).add("learned", _SPANS)


def personal_data(text: Column, field: RandomField) -> Column:
    """A struct of two lists of spans ``kind, start, end`` of a text column:
    ``patterns``, and ``learned`` for what only the field finds.

    Places count characters from 0, ends exclusive. Spans that touch one of the
    patterns' are not repeated. A null or empty text has none.
    """

    @pandas_udf(FOUND)
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            texts = [text or "" for text in texts]
            for fixed, more in zip(map(pattern_spans, texts), field.spans(texts)):
                rows.append((fixed, [s for s in more if not any(s[1] < f[2] and f[1] < s[2] for f in fixed)]))
            as_rows = lambda spans: [{"kind": k, "start": s, "end": e} for k, s, e in spans]
            yield pd.DataFrame({"patterns": [as_rows(r[0]) for r in rows], "learned": [as_rows(r[1]) for r in rows]})

    return found(text)
