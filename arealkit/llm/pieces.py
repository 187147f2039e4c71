"""SentencePiece encoding by merges, and decoding, checked against the sentencepiece library."""

from __future__ import annotations

import re
from array import array
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from arealkit.llm.text import Memo, map_texts

# The library writes a space as this character, and takes one for the other.
MARK = "▁"
_LETTERS = r"[^\W_²³¹]"


class MergeEncoder:
    """Encodes and decodes with a merge-type vocabulary that leaves characters as they are."""

    def __init__(self, model_file: str):
        self.library = lib = SentencePieceProcessor(model_file=model_file)
        if lib.normalize("Ａ  a ") != f"{MARK}Ａ{MARK}{MARK}a{MARK}":
            raise ValueError("only vocabularies without text normalisation are supported")
        special = (lib.is_control, lib.is_unknown, lib.is_byte, lib.is_unused)
        self.pieces = {lib.id_to_piece(i).replace(MARK, " "): i for i in range(lib.get_piece_size()) if not any(kind(i) for kind in special)}
        self.cost = {piece: -lib.get_score(i) for piece, i in self.pieces.items() if len(piece) > 1}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # No piece reaches into the next word, or from letters and digits to other characters
        # or back, so these parts of a text can be encoded one by one.
        self.words = re.compile(f" *(?:{_LETTERS}+|(?:(?!{_LETTERS})[^ ])+)| +")
        self.new_line = len(lib.encode("\n"))
        if any("\n" in p or self.words.fullmatch(p) is None for p in self.pieces):
            raise ValueError("only vocabularies whose pieces stay within a word are supported")
        self.differing: set[str] = set()

    def merge(self, word: str) -> list[int]:
        """Ids of one word: an agenda of adjacent pairs joins the best-scored one first, the leftmost of equals."""
        cost = self.cost
        parts: list[str] = list(word)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        agenda = [(cost[pair], at, pair) for at, pair in enumerate(map(str.__add__, parts, parts[1:])) if pair in cost]
        heapify(agenda)
        while agenda:
            _, at, pair = heappop(agenda)
            right = after[at]
            # A pair is out of date once either part has been joined to something else.
            if not parts[at] or right == len(parts) or len(parts[at]) + len(parts[right]) != len(pair):
                continue
            parts[at], parts[right] = pair, ""
            after[at] = following = after[right]
            if following < len(parts):
                before[following] = at
                if (joined := pair + parts[following]) in cost:
                    heappush(agenda, (cost[joined], at, joined))
            if (left := before[at]) >= 0 and (joined := parts[left] + pair) in cost:
                heappush(agenda, (cost[joined], left, joined))
        ids = list(map(self.pieces.get, filter(None, parts)))
        if None in ids:
            ids = [i for part in filter(None, parts) for i in (
                [self.pieces[part]] if part in self.pieces else [self.bytes[b] for b in part.encode()])]
        return ids

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word as 32-bit numbers; words that the library encodes differently are noted."""
        # The library puts a space before a text; a new line there keeps it off words that have none.
        texts = [w[1:] if w[0] == " " else "\n" + w for w in words]
        skip = [0 if w[0] == " " else self.new_line for w in words]
        out = []
        for word, n, expected in zip(words, skip, self.library.encode(texts, num_threads=1), strict=True):
            if word == " ":  # a lone space, which the library can't be given as a text of its own
                expected = [self.pieces[" "]]
            ids = self.merge(word)
            if ids != expected[n:]:
                ids = expected[n:]
                self.differing.add(word)
            out.append(array("i", ids).tobytes())
        return out

    def encode(self, texts: list[str], memo: Memo) -> list[tuple[np.ndarray, bool]]:
        """For each text its ids, and whether merging agreed with the library; ``memo`` remembers words."""
        split = [self.words.findall(f" {t}".replace(MARK, " ")) if t else [] for t in texts]
        known = memo.of(set().union(*split))
        out = []
        for words in split:
            ids = np.frombuffer(b"".join(map(known.__getitem__, words)), np.int32)
            out.append((ids, not self.differing or self.differing.isdisjoint(words)))
        return out

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1) if ids else []


@lru_cache(maxsize=1)
def _encoder(model_file: str) -> MergeEncoder:
    """One encoder for all tasks of a worker process."""
    return MergeEncoder(model_file)


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode whole texts and decode them again.

    Every distinct word of an Arrow batch is encoded by merging and compared with
    the library; should they ever differ, the library's ids are kept and ``agreed`` is
    false for the text.

    ``docs`` has text; its other columns are kept and must not be named like the new
    ones: ids (array of int), decoded and agreed.
    One row comes back per row.  Null and empty texts have no ids and decode to "".
    """
    def make():
        encoder = _encoder(model_file)
        memo = Memo(encoder.encode_words)  # goes with the task, and so does its memory

        def work(texts: list[str]):
            encoded = encoder.encode(texts, memo)
            decoded = encoder.decode([ids.tolist() for ids, _ in encoded])
            return ((ids, back, same) for (ids, same), back in zip(encoded, decoded, strict=True))

        return work

    return map_texts(docs, "ids array<int>, decoded string, agreed boolean", make)
