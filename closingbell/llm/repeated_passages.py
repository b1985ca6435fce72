"""Substring de-duplication: cut every passage that also occurs elsewhere in the corpus.

A passage of ``window`` words holds exactly one of its document's fixed,
non-overlapping blocks of ``(window + 1) // 2`` words. So only three steps are
needed:

1. index these blocks, and probe them with every rolling window of a block's
   length in all documents;
2. extend each block that occurs elsewhere to the passages around it, and ask
   which of those occur elsewhere as a whole;
3. cut the union of these passages, which are the maximal repeats.

Documents are dealt into chunks. A chunk sends the sorted distinct hashes of
its windows, packed per range of hash values, and gets one bit back for each
hash it asked about. Neither positions nor texts travel with the hashes, a
passage shared by any number of documents counts once per chunk, and no pairs
of documents are ever made.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.rows import with_row_key

#: Words in a chunk, at least; and the hashes a chunk sends to each range, on average, at least.
CHUNK_WORDS = 1_500_000
PACKED_HASHES = 256
BYTES_PER_WORD = 6
#: Text bytes hashed at a time, which bounds temporary memory.
SLICE_BYTES = 1 << 21

_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE_VALUES = np.random.default_rng(20240102).integers(0, 1 << 64, 256, np.uint64)
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
#: Ranges of block hashes are compared by this many leading bits; passages by all 64.
_BLOCK_HASH_BITS = 48


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


@dataclass
class Words:
    """The words of some documents: byte position, hash, place in the document and words left in it."""

    starts: np.ndarray
    hashes: np.ndarray
    place: np.ndarray
    left: np.ndarray

    def windows(self, length: int) -> np.ndarray:
        """The hash of the ``length`` words from each word on; of no meaning where fewer are left."""
        count = len(self.hashes)
        sums = np.zeros(count + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_WORD_BASE, count), out=sums[1:])
        spans = sums[np.minimum(np.arange(count) + length, count)] - sums[:-1]
        return _mix(spans * _powers(pow(_WORD_BASE, -1, 1 << 64), count))


def split_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Split and hash the words of documents that lie one after the other in ``data``."""
    solid = ~_IS_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    letters = data[solid]
    first = np.flatnonzero(begins[solid])
    lengths = np.diff(first, append=len(letters))
    within = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = _powers(_BYTE_BASE, int(lengths.max(initial=0)))
    values = _BYTE_VALUES[letters] * powers[within]
    hashes = _mix(np.add.reduceat(values, first) + lengths.astype(np.uint64)) if len(first) else values
    borders = np.searchsorted(starts, offsets)
    counts = np.diff(borders)
    place = np.arange(len(starts)) - np.repeat(borders[:-1], counts)
    return Words(starts, hashes, place, np.repeat(counts, counts) - place)


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Whole texts, null as empty, in slices: index of the first, bytes, and offsets of each text and the end."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
        yield at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at]
        at = end


def _pack(hashes: np.ndarray) -> bytes:
    """Sorted hashes as gaps, byte by byte of equal weight, so that the high zero bytes compress away."""
    return np.diff(hashes, prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel())


def _bits(packed: bytes, count: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


_QUESTION = "chunk int, part int, hashes binary, again binary, asked binary, known binary"
_ANSWER = "chunk int, part int, found binary, known binary"


def _questions(chunk: int, hashes: np.ndarray, asked: np.ndarray, bits: int, parts: int, known: bytes) -> pa.Table:
    """A chunk's distinct hashes by range, and which of them it asks about.

    ``known`` comes back unchanged with the answers.
    """
    distinct, counts = np.unique(hashes, return_counts=True)
    is_asked = np.isin(distinct, asked)
    borders = np.searchsorted(distinct, np.array([(i << bits) // parts for i in range(1, parts)], np.uint64))
    rows = []
    for part, span in enumerate(map(slice, [0, *borders], [*borders, len(distinct)])):
        own = known if part == chunk % parts else None
        if span.stop > span.start or own:
            again, wanted = np.packbits(counts[span] > 1), np.packbits(is_asked[span])
            rows.append((chunk, part, _pack(distinct[span]), again.tobytes(), wanted.tobytes(), own))
    return _table(rows, _QUESTION)


def _table(rows: list[tuple], schema: str) -> pa.Table:
    fields = [column.split() for column in schema.split(", ")]
    kinds = {"int": pa.int32(), "binary": pa.binary()}
    columns = list(zip(*rows, strict=True)) or [[] for _ in fields]
    return pa.table({name: pa.array(list(c), kinds[kind]) for (name, kind), c in zip(fields, columns, strict=True)})


def _answers(questions: pa.Table) -> pa.Table:
    """For one range of hashes, tell every chunk which of those it asked about occur at another place."""
    rows = questions.to_pylist()
    sets = [_unpack(r["hashes"]) for r in rows]
    together = np.concatenate(sets)
    again = np.concatenate([_bits(r["again"], len(s)) for r, s in zip(rows, sets, strict=True)])
    order = np.argsort(together, kind="stable")
    ordered = together[order]
    same = ordered[1:] == ordered[:-1]
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    found, at = [], 0
    for row, own in zip(rows, sets, strict=True):
        here = again[at : at + len(own)][_bits(row["asked"], len(own))]
        at += len(own)
        found.append((row["chunk"], row["part"], np.packbits(here).tobytes(), row["known"]))
    return _table(found, _ANSWER)


def _found(answers: pa.Table, hashes: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Those of a chunk's ``hashes``, sorted and distinct, that the answers call repeated."""
    bits_of = {r["part"]: r["found"] for r in answers.to_pylist()}
    borders = np.searchsorted(hashes, np.array([(i << bits) // parts for i in range(1, parts)], np.uint64))
    kept = [hashes[:0]]
    for part, span in enumerate(map(slice, [0, *borders], [*borders, len(hashes)])):
        if span.stop > span.start:
            kept.append(hashes[span][_bits(bits_of[part], span.stop - span.start)])
    return np.concatenate(kept)


@dataclass
class _Passages:
    """What a chunk computes for passages of ``window`` words when hashes fall into ``parts`` ranges."""

    window: int
    parts: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def _blocks(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of windows of a block's length, where they are whole, and where the fixed blocks start."""
        whole = (words.left >= self.block) & (words.left + words.place >= self.window)
        hashes = words.windows(self.block) >> np.uint64(64 - _BLOCK_HASH_BITS)
        return hashes, whole, whole & (words.place % self.block == 0)

    def ask_blocks(self, chunk: int, texts: pa.Array) -> pa.Table:
        rolling, fixed = [np.empty(0, np.uint64)], [np.empty(0, np.uint64)]
        for _, data, offsets in _slices(texts):
            hashes, whole, starts = self._blocks(split_words(data, offsets))
            rolling.append(hashes[whole])
            fixed.append(hashes[starts])
        return _questions(
            chunk, np.concatenate(rolling), np.unique(np.concatenate(fixed)), _BLOCK_HASH_BITS, self.parts, b""
        )

    def _repeated_blocks(self, texts: pa.Array, answers: pa.Table) -> np.ndarray:
        fixed = [np.empty(0, np.uint64)]
        for _, data, offsets in _slices(texts):
            hashes, _, starts = self._blocks(split_words(data, offsets))
            fixed.append(hashes[starts])
        return _found(answers, np.unique(np.concatenate(fixed)), _BLOCK_HASH_BITS, self.parts)

    def _around(self, words: Words, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of the passages whose fixed block is repeated, and the passages' hashes."""
        hashes, _, starts = self._blocks(words)
        hit = np.zeros(len(starts) + self.block, bool)
        hit[np.flatnonzero(starts)[np.isin(hashes[starts], repeated)]] = True
        first = np.flatnonzero(words.left >= self.window)
        first = first[hit[first + -words.place[first] % self.block]]
        return first, words.windows(self.window)[first]

    def ask_passages(self, chunk: int, texts: pa.Array, answers: pa.Table) -> pa.Table:
        repeated = self._repeated_blocks(texts, answers)
        asked = [np.empty(0, np.uint64)]
        for _, data, offsets in _slices(texts):
            asked.append(self._around(split_words(data, offsets), repeated)[1])
        hashes = np.concatenate(asked)
        return _questions(chunk, hashes, hashes, 64, self.parts, repeated.tobytes())

    def cut(self, texts: pa.Array, answers: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Texts without their repeated passages, words before, and words removed."""
        blocks = np.frombuffer(b"".join(r or b"" for r in answers["known"].to_pylist()), np.uint64)
        around = [(np.empty(0, int), np.empty(0, np.uint64))]
        kept, n_words, n_removed = [], [], []
        for _, data, offsets in _slices(texts):
            around.append(self._around(split_words(data, offsets), blocks))
        repeated = _found(answers, np.unique(np.concatenate([h for _, h in around])), 64, self.parts)
        for (_, data, offsets), (first, hashes) in zip(_slices(texts), around[1:], strict=True):
            words = split_words(data, offsets)
            first = first[np.isin(hashes, repeated)]
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, first, 1)
            np.add.at(change, first + self.window, -1)
            removed = np.cumsum(change[:-1]) > 0
            # A removed word goes with the space after it, up to the next word or the end of the text.
            ends = np.concatenate([words.starts[1:], [len(data)]]) if len(words.starts) else words.starts
            text_end = offsets[np.searchsorted(offsets, words.starts, "right")]
            ends = np.minimum(ends, text_end)
            edge = np.zeros(len(data) + 1, np.int8)
            edge[words.starts[removed]] += 1
            edge[ends[removed]] -= 1
            stays = np.cumsum(edge[:-1], dtype=np.int8) == 0
            borders = np.searchsorted(words.starts, offsets)
            sizes = np.concatenate([[0], np.cumsum(stays)])[offsets]
            n_words.append(np.diff(borders))
            n_removed.append(np.diff(np.concatenate([[0], np.cumsum(removed)])[borders]))
            buffers = [None, pa.py_buffer(sizes.astype(np.int64)), pa.py_buffer(data[stays])]
            kept.append(pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers))
        return pa.concat_arrays(kept), np.concatenate(n_words), np.concatenate(n_removed)


def cut_repeated_passages(
    docs: DataFrame, carried: list[str], text_col: str = "text", window: int = 35
) -> DataFrame:
    """Remove each word covered by ``window`` consecutive words that also start anywhere else.

    "Anywhere else" includes other places of the same document. Words are
    compared exactly; the space between them is not compared. All passages are
    judged on the input, so every copy of a passage goes, not all but one.

    Returns one row per input row: the ``carried`` columns, ``text_col`` with
    the repeated words cut out (a text without any is unchanged; null becomes
    empty), ``n_words`` and ``n_removed``. Rows may repeat and ids may be null:
    rows are never matched by id, and equal rows spread over all chunks. Equal
    long rows count as copies of each other. Carried columns must not be named like the three others. An empty
    table gives no rows.
    """
    docs = with_row_key(docs, "_row").select(*carried, text_col, "_row")
    total = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    words = total // BYTES_PER_WORD
    parts = max(1, math.ceil(words / max(CHUNK_WORDS, math.isqrt(PACKED_HASHES * words))))
    work = _Passages(window, parts)
    chunk = F.pmod(F.xxhash64("_row"), F.lit(parts)).cast("int")
    texts = docs.select(*carried, text_col, chunk.alias("_chunk"))

    def column(table: pa.Table, name: str) -> pa.Array:
        return pa.concat_arrays(table.column(name).chunks) if len(table) else pa.array([], table.schema.field(name).type)

    def ask_blocks(table: pa.Table) -> pa.Table:
        return work.ask_blocks(table["_chunk"][0].as_py(), column(table, text_col))

    def ask_passages(table: pa.Table, answers: pa.Table) -> pa.Table:
        return work.ask_passages(table["_chunk"][0].as_py(), column(table, text_col), answers)

    def cut(table: pa.Table, answers: pa.Table) -> pa.Table:
        kept, n_words, n_removed = work.cut(column(table, text_col), answers)
        result = {name: table[name] for name in carried} | {text_col: kept.cast(pa.string())}
        return pa.table(result | {"n_words": n_words, "n_removed": n_removed})

    by_chunk = texts.groupBy("_chunk")
    blocks = by_chunk.applyInArrow(ask_blocks, _QUESTION).groupBy("part").applyInArrow(_answers, _ANSWER)
    passages = by_chunk.cogroup(blocks.groupBy("chunk")).applyInArrow(ask_passages, _QUESTION)
    answers = passages.groupBy("part").applyInArrow(_answers, _ANSWER)
    kinds = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*carried).schema]
    schema = ", ".join([*kinds, f"`{text_col}` string", "n_words long", "n_removed long"])
    return by_chunk.cogroup(answers.groupBy("chunk")).applyInArrow(cut, schema)
