"""Pack documents into as few training sequences of fixed length as possible.

Documents are dealt to partitions, and each packs its own by best-fit
decreasing: the longest first, always into the fullest sequence with room.
Dual-feasible functions give a number of sequences that no packing can go
below, which certifies a partition that needs no more. What lies in sequences
with gaps is then exchanged between partitions and packed again, until the
total reaches its own bound or stops falling.
"""

from __future__ import annotations

import re
import unicodedata
from array import array
from collections.abc import Iterator
from functools import cached_property
from math import ceil
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from closingbell.llm.bpe import _byte_symbols
from closingbell.llm.rows import utf8_values
from closingbell.tables import ensure_checkpoint_dir, shared_work_dir

#: Documents that one partition packs, about, and how often gaps are exchanged at most.
PACKED_TOGETHER, EXCHANGES = 200_000, 8
#: Strings whose ids a task remembers.
REMEMBERED = 1_000_000
#: How the vocabulary splits a lower-case string without spaces; the first form is for ASCII alone.
_ASCII_PIECES = re.compile(rb"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+").findall
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+").findall
#: The first byte of UTF-8 characters from U+0300.
_FIRST_OTHER = 0xCC
_SYMBOLS = {byte: symbol for symbol, byte in _byte_symbols().items()}


class _PieceIds(dict):
    """Maps a piece, as UTF-8, to its token ids; pieces are never merged with each other."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__()
        self.tokenize = tokenizer.model.tokenize

    def __missing__(self, piece: bytes) -> bytes:
        tokens = self.tokenize(piece.decode("latin-1").translate(_SYMBOLS))
        ids = self[piece] = array("I", [token.id for token in tokens]).tobytes()
        return ids


class SpacedEncoder(dict):
    """Token ids of texts under a vocabulary that drops white space and never merges across it.

    It maps a string that stood between spaces to its ids, as little-endian
    unsigned 32-bit integers, and works each out once. Strings of Latin letters
    are split here; what other characters are depends on the tokenizer's version
    of Unicode, so it splits those itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.pieces = _PieceIds(self.tokenizer)

    def __missing__(self, string: bytes) -> bytes:
        if max(string) >= _FIRST_OTHER or b"<|" in string:  # the latter may be a special string
            found = self.tokenizer.encode(string.decode(), add_special_tokens=False).ids
            ids = array("I", found).tobytes()
        elif string.isascii():
            ids = b"".join(map(self.pieces.__getitem__, _ASCII_PIECES(string.lower())))
        else:
            pieces = _PIECES(unicodedata.normalize("NFC", string.decode()).lower())
            ids = b"".join([self.pieces[piece.encode()] for piece in pieces])
        self[string] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """The ids of a text."""
        if len(self) + len(self.pieces) > REMEMBERED:
            self.clear()
            self.pieces.clear()
        return b"".join(map(self.__getitem__, text.split()))


class SpacedVocabulary:
    """A tokenizer file. Its encoder stays with the worker process, so later tasks know the strings of earlier ones."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            self.content = file.read()

    def __getstate__(self) -> dict:
        return {"content": self.content}

    @cached_property
    def encoder(self) -> SpacedEncoder:
        return SpacedEncoder(self.content)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Store the token ids of every whole text, ended by ``end_id`` and cut into pieces of ``capacity`` tokens.

    Returns ``row`` (a number for the piece), ``id_col``, ``piece``, ``start``,
    ``length``, ``token_ids`` and their ``ids_crc32``.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(SpacedVocabulary(tokenizer_path))
    end, names = np.array([end_id], "<u4").tobytes(), [id_col, "piece", "start", "length", "token_ids", "ids_crc32"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared.value.encoder
        for batch in batches:
            texts = utf8_values(batch.column(1))
            for at in range(0, len(texts), 500):
                encoded = [encoder.encode(t or b"") for t in texts[at : at + 500]]
                pieces = [
                    (row, i, (ids + end)[i * 4 * capacity : (i + 1) * 4 * capacity])
                    for row, ids in enumerate(encoded, at)
                    for i in range(len(ids) // 4 // capacity + 1)
                ]
                rows, places, ids = zip(*pieces)
                columns = [
                    batch.column(0).take(pa.array(rows)),
                    pa.array(places, pa.int32()),
                    pa.array([capacity * i for i in places], pa.int64()),
                    pa.array([len(i) // 4 for i in ids], pa.int64()),
                    pa.array(ids, pa.binary()),
                    pa.array(map(crc32, ids), pa.int64()),
                ]
                yield pa.record_batch(columns, names=names)

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    schema = f"`{id_col}` {kind}, piece int, start long, length long, token_ids binary, ids_crc32 long"
    pieces = docs.select(id_col, text_col).mapInArrow(cut, schema)
    folder = shared_work_dir(spark, "token-pieces")
    pieces.withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    return spark.read.parquet(folder)


def fewest_sequences(counts: np.ndarray) -> int:
    """A number of sequences that no packing can go below; ``counts[n]`` documents have ``n`` tokens.

    The last index is the sequences' length. A dual-feasible function changes
    lengths so that what fits one sequence still does; the changed total, in
    sequences, is then a lower bound. Two families are tried: one counts
    documents over ``capacity - e`` as whole sequences and drops those below
    ``e``; the other rounds lengths down to parts of a sequence.
    """
    counts, capacity = counts.astype(np.int64), len(counts) - 1
    lengths = np.arange(capacity + 1)
    below, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    e = np.arange(1, capacity // 2 + 1)
    whole = below[-1] - below[capacity - e]
    best = int(np.max(whole - (tokens[e - 1] - tokens[capacity - e]) // capacity, initial=0))
    for parts in range(1, 33):
        scaled = (parts + 1) * lengths
        changed = np.where(scaled % capacity == 0, lengths * parts, scaled // capacity * capacity)
        best = max(best, -int(-(counts @ changed) // (capacity * parts)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of each document, the longest placed first, where least room is left."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0  # bit r of ``rooms`` is set if a sequence has room for exactly r tokens
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        sequence[i], offset[i] = chosen, capacity - room
        room -= length
        if room:
            with_room[room].append(chosen)
            rooms |= 1 << room
    return sequence, offset


def _pack_partitions(open_rows: DataFrame, partitions: int, capacity: int, exchange: int) -> DataFrame:
    """Deal rows to partitions and pack each; ``to_exchange`` marks what another partition might place better."""

    def pack(table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(sequence, lengths)
        certified = len(filled) == fewest_sequences(np.bincount(lengths, minlength=capacity + 1))
        gaps = filled[sequence] < capacity if certified else np.ones(len(lengths), bool)
        numbers = (exchange << 58) + (table["partition"].to_numpy().astype(np.int64) << 20) + sequence
        columns = [table["row"], table["length"], pa.array(numbers), pa.array(offset), pa.array(gaps)]
        return pa.table(columns, names=["row", "length", "sequence_id", "offset", "to_exchange"])

    dealt = open_rows.select("row", "length", F.pmod(F.xxhash64("row", F.lit(exchange)), F.lit(partitions)).alias("partition"))
    schema = "row long, length long, sequence_id long, offset long, to_exchange boolean"
    return dealt.groupBy("partition").applyInArrow(pack, schema).checkpoint()


def _n_sequences(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def pack_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece, by ``row`` and ``length``, a ``sequence_id`` and an ``offset``; offsets leave no gaps.

    No length may exceed ``capacity``. Only numbers are shuffled. A partition
    packs a fixed number of pieces, dealt by a hash, so it fits any task.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row per possible length
        counts[length] = n
    fewest = fewest_sequences(counts)
    whole = pieces.where(F.col("length") == capacity)
    done = whole.select("row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    used, n_open = int(counts[capacity]), int(counts[:capacity].sum())
    best = _pack_partitions(pieces.where(F.col("length") < capacity), ceil(n_open / PACKED_TOGETHER) or 1, capacity, 0)
    for exchange in range(1, EXCHANGES + 1):
        if used + _n_sequences(best) <= fewest:
            break
        given = best.where("to_exchange")
        partitions = ceil(given.count() / PACKED_TOGETHER) or 1
        again = _pack_partitions(given, partitions, capacity, exchange)
        if _n_sequences(again) >= _n_sequences(given):
            break
        kept = best.where("not to_exchange")
        done, used, best = done.unionByName(kept.select(done.columns)), used + _n_sequences(kept), again
    return done.unionByName(best.select(done.columns))


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 4096,
    end_id: int = 1,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Encode all documents and place them in as few sequences of ``capacity`` tokens as can be found.

    Returns one row per piece: ``id_col``, ``piece`` (from 0), ``start`` (tokens
    of the document before it), ``length``, ``token_ids`` (little-endian
    unsigned 32-bit integers), ``ids_crc32``, ``sequence_id`` and ``offset``.
    Only documents longer than a sequence are cut.

    The vocabulary must drop white space. A null or empty text is ``end_id``
    alone. Repeated rows and null ids are placed like any other row. An empty
    table gives no rows. Other columns are not read, so their names may be
    anything. Token ids are stored once and meet their places in one join;
    leave ``token_ids`` out of what you select and they stay where they are.
    """
    pieces = cut_documents(docs, tokenizer_path, end_id, capacity, id_col, text_col)
    return pieces.join(pack_sequences(pieces.select("row", "length"), capacity), "row").drop("row")
