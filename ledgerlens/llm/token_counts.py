"""Token counts by greedy longest match in one pass over each word.

The vocabulary is a trie of byte strings.  Every node has a failure link to the node for what remains
after the longest pieces that must end before it are split off, and the number of those pieces.
Following links therefore gives the number of pieces of a word in time linear in its length,
without building the pieces or going back over the text.

Pieces that end a word are distinct from those inside one.  A word with a part no piece covers is one
unknown token.  Null texts and texts of white space have no tokens.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import deque

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"""
WORD_END = 256


class LongestMatch:
    """The automaton of a vocabulary of byte strings, given as tuples of symbols up to ``WORD_END``."""

    def __init__(self, pieces):
        self.steps: dict[int, int] = {}
        ends, children = {0: False}, {0: []}
        for piece in pieces:
            node = 0
            for symbol in piece:
                key = node * 257 + symbol
                if key not in self.steps:
                    self.steps[key] = len(ends)
                    children[node].append((symbol, len(ends)))
                    children[len(ends)], ends[len(ends)] = [], False
                node = self.steps[key]
            ends[node] = ends[node] or node > 0
        #: -1 where no split of what has been read is possible
        self.links, self.pieces = [-1] * len(ends), [0] * len(ends)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for symbol, child in children[node]:
                queue.append(child)
                if ends[child]:
                    self.links[child], self.pieces[child] = 0, 1
                    continue
                back, count = self.links[node], self.pieces[node]
                while back >= 0 and back * 257 + symbol not in self.steps:
                    count += self.pieces[back]
                    back = self.links[back]
                if back >= 0:
                    self.links[child], self.pieces[child] = self.steps[back * 257 + symbol], count

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; 1 if it cannot be split into pieces."""
        node = total = 0
        for symbol in (*word, WORD_END):
            while (after := self.steps.get(node * 257 + symbol)) is None:
                total += self.pieces[node]
                node = self.links[node]
                if node < 0:
                    return 1
            node = after
        while node > 0:
            total += self.pieces[node]
            node = self.links[node]
        return total if node == 0 else 1


def byte_symbols() -> dict[str, int]:
    """Characters that stand for bytes in byte-level vocabularies: printable bytes for themselves,
    all others for characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def load_vocabulary(path: str | None = None) -> LongestMatch:
    """The automaton of a tokenizer's JSON file whose pieces mark word ends with a suffix.

    Without a path, ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names is read.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        content = json.load(file)
    symbols, suffix = byte_symbols(), content["model"].get("end_of_word_suffix") or ""
    special = {token["content"] for token in content.get("added_tokens", [])}
    pieces = []
    for piece in content["model"]["vocab"]:
        if piece not in special:
            ends = bool(suffix) and piece.endswith(suffix)
            inner = piece.removesuffix(suffix) if ends else piece
            pieces.append((*(symbols[c] for c in inner), *([WORD_END] if ends else [])))
    return LongestMatch(pieces)


def with_token_counts(documents: DataFrame, vocabulary: LongestMatch, text: str = "text", name: str = "n_tokens") -> DataFrame:
    """``documents`` plus ``name``: the number of tokens of the normalised, lower-case text."""

    @F.arrow_udf("long")
    def tokens(texts: pa.Array) -> pa.Array:
        find, known, out = regex.compile(WORDS).findall, {}, np.zeros(len(texts), np.int64)
        for i, content in enumerate(texts):
            total = 0
            for word in find(unicodedata.normalize("NFC", content.as_py() or "").lower()):
                count = known.get(word)
                if count is None:
                    count = known[word] = vocabulary.count(word.encode("utf-8", "replace"))
                total += count
            out[i] = total
            if len(known) > 1_000_000:
                known.clear()
        return pa.array(out)

    return documents.select(*[F.col(c) for c in documents.columns if c != name], tokens(F.col(text)).alias(name))
