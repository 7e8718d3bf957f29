"""Token ids of whole texts, from a tokenizers file."""

from __future__ import annotations

import os
import re
from struct import pack

import numpy as np

from ripplerank.llm.shared import ENTRY_BYTES, kept_by_worker

ID_BYTES = 4
WORD_BYTES = 200_000_000
TAIL_BYTES = 40_000_000

# A space before a non-space always starts a new pre-token; other spaces may belong to a longer run.
_OTHER_SPACE = re.compile(r" (?=\s|$)")
_WORD_START = re.compile(r"(?= \S)")
# Further places inside such a unit where pre-tokens always end: between a letter and a mark, and around a lone line feed.
_INNER = re.compile(r"(?<=[^\W\d_])(?=[.,;:!?|\n])|(?<=\S\n)(?=\S)|(?<=[.,;:!?|])(?=\n)")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class RecentlyUsed:
    """Ids by word; forgets what was not asked for lately. Half of its ``room``, in bytes, is for new entries, half for the last ones."""

    def __init__(self, room: int):
        self.room, self.taken, self.new, self.last = room, 0, {}, {}

    def turn_over(self) -> None:
        if self.taken > self.room // 2:
            self.last, self.new, self.taken = self.new, {}, 0

    def put(self, entries: dict[str, bytes]) -> None:
        self.new.update(entries)
        self.taken += sum(map(len, entries)) + sum(map(len, entries.values())) + ENTRY_BYTES * len(entries)

    def recall(self, keys: set[str]) -> list[str]:
        """Bring back entries from among the last ones; the keys that are in neither half."""
        last = self.last
        self.put({key: last[key] for key in keys if key in last})
        return [key for key in keys if key not in last]


class Encoder:
    """Encode texts with a tokenizer, calling it once for each distinct word that it has not met lately.

    Byte-pair merges never cross the borders of pre-tokens, so a text's ids are
    those of its words one after another. Ids are little-endian unsigned 32-bit
    integers. Strings of special tokens in a text count as ordinary text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # Words that follow a space, and what follows the first part of such a word.
        self.words, self.tails = RecentlyUsed(WORD_BYTES), RecentlyUsed(TAIL_BYTES)

    def _encode_new(self, kept: RecentlyUsed, keys: set[str], before: str) -> None:
        """Put the ids of those ``keys`` that are not known yet into ``kept``; ``before`` is the text that comes before each."""
        if new := kept.recall({key for key in keys if key not in kept.new}):
            encoded = self.tokenizer.encode_batch_fast([before + key for key in new], add_special_tokens=False)
            kept.put({key: pack(f"<{len(ids)}I", *ids) for key, ids in zip(new, [e.ids for e in encoded])})

    def _learn(self, words: set[str]) -> None:
        unknown = self.words.recall(words)
        # Words of letters alone have no inner borders.
        parts = {w: ps for w in unknown if not w.isalpha() and len(ps := _INNER.split(w)) > 1}
        self.tails.turn_over()
        self._encode_new(self.tails, {p for ps in parts.values() for p in ps[1:]}, "")
        self._encode_new(self.words, {parts[w][0] if w in parts else w for w in unknown}, " ")
        known, tails = self.words.new, self.tails.new
        self.words.put({w: known[ps[0]] + b"".join([tails[p] for p in ps[1:]]) for w, ps in parts.items()})

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; null counts as the empty text."""
        text = text or ""
        if _OTHER_SPACE.search(text):
            first, *words = _WORD_START.split(text)
            words = [w[1:] for w in words]
        else:
            first, *words = text.split(" ")
        self.words.turn_over()
        known = self.words.new
        ids = list(map(known.get, words))
        if None in ids:
            missing = [i for i, found in enumerate(ids) if found is None]
            self._learn({words[i] for i in missing})
            for i in missing:
                ids[i] = known[words[i]]
        start = np.array(self.tokenizer.encode(first, add_special_tokens=False).ids, "<u4").tobytes() if first else b""
        return start + b"".join(ids)


def encoder(path: str) -> Encoder:
    """The encoder of this Python worker, kept between tasks."""
    return kept_by_worker(path, lambda: Encoder(path))
