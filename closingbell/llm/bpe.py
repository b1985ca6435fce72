"""Byte-level BPE: encode whole texts to token ids and decode ids to text.

The encoder never runs the merge loop over a text. Per piece of the split
pattern it takes the longest vocabulary token at each position, found by one
Aho-Corasick pass, and accepts it only if it may stand next to the token
before it. If no shorter token fits either, it steps back one token and never
tries that position again, so the work is linear in the piece. Two tokens may
be neighbours when BPE, run on their joined bytes, would not merge across the
border; that makes the accepted sequence exactly what the merge rules give.

The decoder gathers bytes from one blob through a table of token offsets.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from closingbell.llm.rows import utf8_values

#: The split pattern of byte-level BPE vocabularies: contractions, letters, digits, other signs, space.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
SPLIT_CLASSES = {"L": r"\p{L}+", "N": r"\p{N}+", "S": r"\p{White_Space}+"}
#: Pieces up to this many characters are remembered, in a memory of at most this many pieces.
CACHED_PIECE_CHARS = 32
CACHED_PIECES = 400_000
CACHED_PAIRS = 300_000
#: Ids decoded at a time, which bounds the memory a very long text takes.
DECODE_SLICE = 1 << 18


def _byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def _splitter(last: int) -> re.Pattern[str]:
    """The split pattern for texts up to code point ``last``, its Unicode classes written out as ranges.

    Up to 0xFFFF ``re`` looks such classes up in a table; beyond, it goes through the ranges.
    """
    characters = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)
    pattern = SPLIT_PATTERN
    for name, runs in SPLIT_CLASSES.items():
        ranges = (f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in regex.findall(runs, characters))
        pattern = pattern.replace(f"{{{name}}}", "".join(ranges))
    return re.compile(pattern)


@dataclass
class Vocabulary:
    """Tokens, merges and special strings of a byte-level BPE; what encoding needs is built on first use."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_json(cls, path: str) -> Vocabulary:
        """Read a tokenizer JSON file with a byte-level BPE model."""
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        symbols, ids = _byte_symbols(), content["model"]["vocab"]
        special = {t["content"]: t["id"] for t in content["added_tokens"]}
        tokens = [b""] * (1 + max([*ids.values(), *special.values()]))
        for token, i in ids.items():
            tokens[i] = bytes(symbols[c] for c in token)
        for token, i in special.items():
            tokens[i] = token.encode()
        pairs = (m if isinstance(m, list) else m.split(" ") for m in content["model"]["merges"])
        return cls(tokens, [(ids[a], ids[b], ids[a + b]) for a, b in pairs], special)

    def __getstate__(self) -> dict:
        return {"tokens": self.tokens, "merges": self.merges, "special": self.special}

    @cached_property
    def encoder(self) -> Encoder:
        return Encoder(self)

    @cached_property
    def offsets(self) -> np.ndarray:
        return np.concatenate([[0], np.cumsum([len(t) for t in self.tokens])]).astype(np.int64)

    @cached_property
    def blob(self) -> np.ndarray:
        return np.frombuffer(b"".join(self.tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids; bytes that are not UTF-8 become the replacement character."""
        parts = []
        for at in range(0, len(ids), DECODE_SLICE):
            some = ids[at : at + DECODE_SLICE]
            starts = self.offsets[some]
            lengths = self.offsets[some + 1] - starts
            before = np.cumsum(lengths) - lengths
            parts.append(self.blob[np.repeat(starts - before, lengths) + np.arange(lengths.sum())].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class Encoder(dict):
    """Encodes texts with one vocabulary; as a dict it maps a piece to its ids as little-endian bytes."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        super().__init__()
        self.lengths = [len(t) for t in vocabulary.tokens]
        self.special = vocabulary.special
        self.split_plain, self.split_any = _splitter(0xFFFF).findall, _splitter(0x10FFFF).findall
        self.borders = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.rank = {(a, b): r for r, (a, b, _) in enumerate(vocabulary.merges)}
        self.parts = {whole: (a, b, r) for r, (a, b, whole) in reversed(list(enumerate(vocabulary.merges)))}
        self.pairs: dict[tuple[int, int], bool] = {}
        ordinary = {t: i for i, t in enumerate(vocabulary.tokens) if t and i not in self.special.values()}
        self.automaton = ahocorasick.Automaton()
        for token, i in ordinary.items():
            self.automaton.add_word(token.decode("latin-1"), i)
        self.automaton.make_automaton()
        self.shorter = {i: self._longest_prefix(t, ordinary) for t, i in ordinary.items()}

    @staticmethod
    def _longest_prefix(token: bytes, ordinary: dict[bytes, int]) -> int | None:
        return next((ordinary[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ordinary), None)

    def _edge(self, token: int, right: bool) -> list[tuple[int, float]]:
        """The tokens that lie at one end of a token while it is merged, each with the rank of its next merge."""
        edge, next_rank = [], float("inf")
        while token in self.parts:
            edge.append((token, next_rank))
            left_part, right_part, next_rank = self.parts[token]
            token = right_part if right else left_part
        return [*edge, (token, next_rank)][::-1]

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves the border between two tokens alone."""
        a, b = self._edge(left, right=True), self._edge(right, right=False)
        i = j = 0
        while True:
            (x, x_next), (y, y_next) = a[i], b[j]
            across = self.rank.get((x, y))
            # Equal ranks are the same pair of tokens, and the leftmost pair merges first.
            if across is not None and across < x_next and across <= y_next:
                return False
            if x_next == y_next == float("inf"):
                return True
            if x_next <= y_next:
                i += 1
            else:
                j += 1

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one piece of the split pattern."""
        size, lengths, pairs = len(piece), self.lengths, self.pairs
        longest = [0] * (size + 1)
        for end, token in self.automaton.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token  # a later end is a longer token
        if len(pairs) >= CACHED_PAIRS:
            pairs.clear()
        ids: list[int] = []
        dead = bytearray(size + 1)  # positions from which no valid sequence was found
        at, token = 0, longest[0]
        while at < size:
            end = at + lengths[token]
            fits = not dead[end]
            if fits and ids:
                pair = ids[-1], token
                fits = pairs.get(pair)
                if fits is None:
                    fits = pairs[pair] = self._neighbours(*pair)
            if fits:
                ids.append(token)
                at, token = end, longest[end]
            elif (prefix := self.shorter[token]) is not None:
                token = prefix
            else:
                dead[at] = 1
                token = ids.pop()
                at -= lengths[token]
        return ids

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(piece) <= CACHED_PIECE_CHARS:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def split(self, text: str) -> list[str]:
        """The pieces of a text; BPE never merges across their borders."""
        plain = len(text.encode("utf-16-le")) == 2 * len(text)
        return self.split_plain(text) if plain else self.split_any(text)

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if self.borders is None:
            return b"".join(map(self.__getitem__, self.split(text)))
        out = []
        for k, part in enumerate(self.borders.split(text)):
            if k % 2:
                out.append(self.special[part].to_bytes(4, "little"))
            elif part:
                out.extend(map(self.__getitem__, self.split(part)))
        return b"".join(out)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that these ids decode to.

    Returns one row per input row: ``id_col``, ``token_ids`` (binary, one
    little-endian unsigned 32-bit integer per token, the form training shards
    store) and ``decoded``. A null text counts as empty: no ids and an empty
    text. A special string in a text gives its special id. Other columns are
    not read, so their names may be anything. An empty table gives no rows.

    Rows never leave their task, so no key can be hot. The vocabulary has a
    fixed size and is broadcast; the memory of pieces has a fixed bound.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value
        encoder = vocabulary.encoder
        for batch in batches:
            texts = utf8_values(batch.column(1))
            for at in range(0, len(texts), 1000):
                ids = [encoder.encode((t or b"").decode("utf-8", "replace")) for t in texts[at : at + 1000]]
                decoded = [vocabulary.decode(np.frombuffer(i, "<u4")) for i in ids]
                yield pa.record_batch(
                    [batch.column(0).slice(at, 1000), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=[id_col, "token_ids", "decoded"],
                )

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode, f"`{id_col}` {kind}, token_ids binary, decoded string")
