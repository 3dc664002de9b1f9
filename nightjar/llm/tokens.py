"""Token ids of a byte-level BPE vocabulary, inside Spark tasks."""

from __future__ import annotations

import json
import os
import threading

import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ready: dict[int, tiktoken.Encoding] = {}
_lock = threading.Lock()


def bytes_of_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable
    Latin-1 stands for itself, the other bytes follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """A vocabulary file of the ``tokenizers`` library, run by ``tiktoken``.

    Such a file numbers its tokens in merge order, so both libraries give the
    same ids; ``tiktoken`` needs a fifth of the time. The file is read once, on
    the driver, and travels with the task: executors need no copy. As in the
    file's own library, the text of an added token becomes that token.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        letters = bytes_of_letters()
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.ranks = {
            bytes(letters[c] for c in token): number
            for token, number in described["model"]["vocab"].items()
            if token not in self.special
        }
        self.key = hash((path, os.path.getsize(path), len(self.ranks)))

    def encoding(self) -> tiktoken.Encoding:
        """The encoder, built once per Python worker."""
        with _lock:
            if self.key not in _ready:
                _ready[self.key] = tiktoken.Encoding(
                    "vocabulary", pat_str=SPLIT, mergeable_ranks=self.ranks, special_tokens=self.special
                )
            return _ready[self.key]

    def ids(self, text: str):
        """The ids of one text, as a numpy array of unsigned 32-bit numbers."""
        return self.encoding().encode_to_numpy(text, allowed_special="all")
