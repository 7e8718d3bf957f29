"""Token counts of greedy longest-match word pieces, without building the pieces."""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from unicodedata import normalize

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

MAX_CACHED = 500_000
WORD_END = "</w>"
FINAL = 256

# How the vocabulary's tokenizer splits a word.
_SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: printable ones for themselves, the rest from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceCounter:
    """A trie of the vocabulary whose failure links carry the number of pieces they complete.

    Matching goes on until a symbol has no edge. The failure link then gives
    the node for what is left of the match after its longest pieces are taken,
    and how many those are, so each symbol of a word is read once. A symbol is a
    byte, or a byte that ends the word.
    """

    def __init__(self, pieces: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        ends = [False]
        for piece in pieces:
            node = 0
            for symbol in piece:
                if symbol not in self.next[node]:
                    self.next[node][symbol] = len(self.next)
                    self.next.append({})
                    ends.append(False)
                node = self.next[node][symbol]
            ends[node] = True
        # -1: what was matched cannot be split into pieces.
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = deque([0])
        while queue:
            above = queue.popleft()
            for symbol, node in self.next[above].items():
                queue.append(node)
                if ends[node]:
                    self.link[node], self.popped[node] = 0, 1
                    continue
                at, popped = self.link[above], self.popped[above]
                while at >= 0 and symbol not in self.next[at]:
                    popped += self.popped[at]
                    at = self.link[at]
                if at >= 0:
                    self.link[node], self.popped[node] = self.next[at][symbol], popped

    def count(self, symbols: list[int]) -> int:
        """The number of pieces, or 1 for a word that the vocabulary cannot spell."""
        node = total = 0
        for symbol in symbols:
            while symbol not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][symbol]
        while node > 0:
            total += self.popped[node]
            node = self.link[node]
        return total if node == 0 else 1


class WordCounts(dict):
    """The number of pieces of a word between white space, computed when first met."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        alphabet = byte_alphabet()
        pieces = []
        for piece in vocabulary:
            symbols = [alphabet[c] for c in piece.removesuffix(WORD_END)]
            if piece.endswith(WORD_END) and symbols:
                symbols[-1] += FINAL
            pieces.append(symbols)
        self.counter = PieceCounter([p for p in pieces if p])

    def __missing__(self, word: str) -> int:
        if len(self) >= MAX_CACHED:
            self.clear()
        total = 0
        for part in _SPLIT.findall(normalize("NFC", word).lower()):
            symbols = list(part.encode())
            symbols[-1] += FINAL
            total += self.counter.count(symbols)
        self[word] = total
        return total


_counts: dict[str, WordCounts] = {}


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Count the word pieces of every whole text.

    ``vocabulary`` is the path of a tokenizers file whose pieces mark the end of
    a word. Texts are put in composed form and lower case and split as that
    file's tokenizer splits them; each word then takes the longest piece that
    fits, again and again. Returns ``doc_id``, ``n_words`` (between white space)
    and ``n_tokens``, one row per row of ``docs``; both are 0 for a null or
    empty text.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if vocabulary not in _counts:
            _counts[vocabulary] = WordCounts(vocabulary)
        of_word = _counts[vocabulary].__getitem__
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column("text"):
                words = (text.as_py() or "").split()
                n_words.append(len(words))
                n_tokens.append(sum(map(of_word, words)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())], names=["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")
