"""Numbers of word pieces by greedy longest match, in one pass over each word.

The vocabulary is a trie. Where the trie has no way on, a failure link tells
where reading continues once the longest pieces are taken off the front, and a
count tells how many pieces that takes. Words are thus counted letter by letter,
without going back and without building their pieces.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from nightjar.llm.tokens import bytes_of_letters

# Runs of letters, single digits, runs of other visible characters.
WORDS = re.compile(r"[^\W\d_]+|\d|(?:[^\w\s]|_)+")
REMEMBERED_WORDS = 200_000
START, INSIDE = 0, 1


class PieceCounter:
    """Counts pieces; ``starting`` ones begin a word, ``continuing`` ones go on inside it.

    State ``START`` has read nothing of a word and ``INSIDE`` nothing since the
    last piece; every other state is a trie node. ``failure[s]`` is the state
    after the pieces at the front of what ``s`` has read are taken off, ``-1``
    if no piece fits there, and ``popped[s]`` is how many pieces those are.
    """

    def __init__(self, starting: Iterable[str], continuing: Iterable[str]):
        self.ways: list[dict[str, int]] = [{}, {}]
        ends = set()
        for root, piece in [*((START, p) for p in starting), *((INSIDE, p) for p in continuing)]:
            state = root
            for letter in piece:
                if letter not in self.ways[state]:
                    self.ways[state][letter] = len(self.ways)
                    self.ways.append({})
                state = self.ways[state][letter]
            if piece:
                ends.add(state)
        self.failure = [-1] * len(self.ways)
        self.popped = [0] * len(self.ways)
        waiting = deque([START, INSIDE])
        while waiting:
            parent = waiting.popleft()
            for letter, state in self.ways[parent].items():
                waiting.append(state)
                if state in ends:
                    self.failure[state], self.popped[state] = INSIDE, 1
                    continue
                at, count = self.failure[parent], self.popped[parent]
                while at >= 0 and letter not in self.ways[at]:
                    at, count = self.failure[at], count + self.popped[at]
                if at >= 0:
                    self.failure[state], self.popped[state] = self.ways[at][letter], count
        self._seen: dict[str, int] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_seen": {}}

    def word(self, word: str) -> int:
        """The number of pieces of one word; 1, the unknown piece, if it can't be split."""
        state, count = START, 0
        for letter in word:
            while letter not in self.ways[state]:
                count += self.popped[state]
                state = self.failure[state]
                if state < 0:
                    return 1
            state = self.ways[state][letter]
        while state > INSIDE:  # what is left to take off at the end of the word
            count += self.popped[state]
            state = self.failure[state]
        return 1 if state < 0 else count

    def text(self, text: str | None) -> tuple[int, int]:
        """The words and the pieces of a text; 0 and 0 for a null or blank one."""
        found = WORDS.findall((text or "").lower())
        seen, total = self._seen, 0
        for word in found:
            count = seen.get(word)
            if count is None:
                if len(seen) >= REMEMBERED_WORDS:
                    seen.clear()
                count = seen[word] = self.word(word.encode("utf-8", "replace").decode("latin-1"))
            total += count
        return len(found), total


def byte_pieces(path: str) -> list[str]:
    """The pieces of a ``tokenizers`` vocabulary file with byte-level tokens.

    Each byte becomes one Latin-1 letter. The file marks the ends of words;
    longest match needs no such mark, so each piece can stand anywhere in a word.
    """
    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"] for t in described["added_tokens"]}
    letters = bytes_of_letters()
    plain = {t.removesuffix("</w>") for t in described["model"]["vocab"] if t not in special}
    return sorted("".join(chr(letters[c]) for c in t) for t in plain)


def piece_counts(text: Column, counter: PieceCounter) -> Column:
    """A struct of ``n_words`` and ``n_tokens`` for a text column."""

    @pandas_udf("n_words long, n_tokens long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([counter.text(t) for t in texts], columns=["n_words", "n_tokens"], dtype="int64")

    return counted(text)


def token_counts(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """``doc_id, n_words, n_tokens`` for every row of ``docs``.

    Rows with null or repeated ids are counted each for itself, null and empty
    texts have no tokens, and columns other than ``doc_id`` and ``text`` are not
    read. An empty table gives an empty result.
    """
    return docs.select("doc_id", piece_counts(F.col("text"), counter).alias("found")).select("doc_id", "found.*")
