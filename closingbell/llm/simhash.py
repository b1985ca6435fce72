"""SimHash near-duplicates: whole-text fingerprints linked at a small bit distance.

Fingerprints within ``radius`` bits agree on all but ``radius`` of the
``BANDS`` bands, so each fingerprint is sent once per choice of agreeing bands
and meets every partner there. A task holds its fingerprints as vertical bit
planes (bit p of 64 rows in one machine word) and compares all rows with the
row ``lag`` places further on at once: per plane one XOR, added to bitwise
carry-save counters. A block of rows is left as soon as all of them exceed
the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.llm.components import connected_components
from closingbell.llm.rows import utf8_values
from closingbell.tables import ensure_checkpoint_dir

HASH_SEED = 42
BANDS = 6
#: Shingles hashed, and words of 64 rows compared, at a time: bounds on a task's memory.
SHINGLE_SLICE = 1 << 17
PLANE_BLOCK = 1 << 12
#: Fingerprints of one key that a task compares; those of a larger key are split among tasks.
KEY_ROWS = 1 << 14
_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_BYTE_PLACE = (256 * np.arange(8)).astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer."""
    words = (text or b"").lower().split()  # on bytes both act on ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts = [0, *(spaces + 1).tolist()]
    ends = [*spaces.tolist(), len(joined)][min(shingle_words, len(words)) - 1 :]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_digest
    for at in range(0, len(ends), SHINGLE_SLICE):
        slices = zip(starts[at : at + SHINGLE_SLICE], ends[at : at + SHINGLE_SLICE], strict=False)
        hashes = np.frombuffer(b"".join([digest(joined[s:e], HASH_SEED) for s, e in slices]), np.uint8)
        counts = np.bincount((hashes.reshape(-1, 8) + _BYTE_PLACE).ravel(), minlength=2048).reshape(8, 256)
        ones += (counts @ _BITS_OF_BYTE).ravel()
    return int(np.packbits(2 * ones > len(ends)).view(">i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: ``id_col`` and its ``fingerprint`` as a long."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t, shingle_words) for t in utf8_values(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(values, pa.int64())], names=[id_col, "fingerprint"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(hashed, f"`{id_col}` {kind}, fingerprint long")


def _band_masks(radius: int) -> list[int]:
    """For each choice of bands that may have to agree, a signed mask of their bits."""
    borders = [64 * i // BANDS for i in range(BANDS + 1)]
    bands = [(1 << high) - (1 << low) for low, high in zip(borders, borders[1:], strict=False)]
    masks = (sum(chosen) for chosen in combinations(bands, BANDS - radius))
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _packed(bits: np.ndarray) -> np.ndarray:
    """Bits along the last axis packed into words of 64."""
    short = -bits.shape[-1] % 64
    padded = np.pad(bits, [(0, 0)] * (bits.ndim - 1) + [(0, short)])
    return np.ascontiguousarray(np.packbits(padded, axis=-1, bitorder="little")).view("<u8")


def _planes(values: np.ndarray) -> np.ndarray:
    """64 vertical bit planes; bit r of a plane's words belongs to row r."""
    bits = np.unpackbits(values.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return _packed(bits.T)


def _further(words: np.ndarray, lag: int) -> np.ndarray:
    """Bit planes moved so that each row stands where the row ``lag`` before it stood."""
    skip, shift = divmod(lag, 64)
    padded = np.pad(words[..., skip:], [(0, 0)] * (words.ndim - 1) + [(0, skip + 1)])
    if not shift:
        return padded[..., :-1]
    return (padded[..., :-1] >> np.uint64(shift)) | (padded[..., 1:] << np.uint64(64 - shift))


def _near_at_lag(planes: np.ndarray, candidates: np.ndarray, lag: int, radius: int) -> np.ndarray:
    """Rows among ``candidates`` whose fingerprint is within ``radius`` bits of the row ``lag`` further on."""
    near = np.zeros(planes.shape[1], np.uint64)
    for at in range(0, planes.shape[1], PLANE_BLOCK):
        block = slice(at, at + PLANE_BLOCK)
        here = planes[:, block]
        there = _further(planes[:, at : at + PLANE_BLOCK + lag // 64 + 1], lag)[:, : here.shape[1]]
        beyond = ~candidates[block]
        counters = [np.zeros_like(beyond) for _ in range(radius.bit_length())]
        for k, carry in enumerate(map(np.bitwise_xor, here, there)):
            for i, counter in enumerate(counters):
                counters[i], carry = counter ^ carry, counter & carry
            beyond = beyond | carry | _exceeds(counters, radius)
            if k % 8 == 7 and beyond.min() == np.uint64(0xFFFFFFFFFFFFFFFF):
                break
        near[block] = ~beyond
    return np.flatnonzero(np.unpackbits(near.view(np.uint8), bitorder="little"))


def _exceeds(counters: list[np.ndarray], radius: int) -> np.ndarray:
    """Rows whose bitwise counter is greater than ``radius``."""
    greater, equal = np.zeros_like(counters[0]), ~np.zeros_like(counters[0])
    for i in reversed(range(len(counters))):
        if radius >> i & 1:
            equal &= counters[i]
        else:
            greater |= equal & counters[i]
            equal &= ~counters[i]
    return greater


def _root(parent: dict[int, int], node: int) -> int:
    while (up := parent.setdefault(node, node)) != node:
        parent[node] = parent[up]
        node = up
    return node


def near_links(keys: np.ndarray, values: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that connect all distinct values with equal keys whose distance is at most ``radius``.

    Rows are sorted by key. Links inside an already connected set are left
    out, so a set of m values gives at most m - 1 links. Keys of many values
    are left as soon as these are all connected.
    """
    links: list[tuple[int, int]] = []
    parent: dict[int, int] = {}
    lag, planes = 1, None
    while True:
        sizes = np.diff(np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]])))
        is_open = sizes > lag
        if lag >= 64 and lag & (lag - 1) == 0 and len(keys):
            roots = np.array([_root(parent, v) for v in values.tolist()])
            first = np.cumsum(sizes) - sizes
            is_open &= np.minimum.reduceat(roots, first) != np.maximum.reduceat(roots, first)
        kept = np.repeat(is_open, sizes)
        if not kept.all():
            keys, values = keys[kept], values[kept]
            planes = None
        if not len(keys):
            return links
        if planes is None:
            planes = _planes(values)
        same = np.zeros(len(keys), np.uint8)
        same[:-lag] = keys[lag:] == keys[:-lag]
        for row in _near_at_lag(planes, _packed(same), lag, radius).tolist():
            a, b = int(values[row]), int(values[row + lag])
            root_a, root_b = _root(parent, a), _root(parent, b)
            if root_a != root_b:
                parent[max(root_a, root_b)] = min(root_a, root_b)
                links.append((a, b))
        lag += 1


def _compare(keyed: DataFrame, radius: int, most: int | None) -> DataFrame:
    """Links ``u``, ``v`` between fingerprints with equal keys.

    A key of more than ``most`` rows is not compared: its rows come back as
    key and fingerprint, with the number of ``blocks`` to split them into.
    """

    def found(table: np.ndarray) -> pa.RecordBatch:
        borders = np.flatnonzero(np.concatenate([[True], table[1:, 0] != table[:-1, 0], [True]]))
        sizes = np.repeat(np.diff(borders), np.diff(borders))
        split = sizes > (most or len(table))
        links = np.array(near_links(*table[~split].T, radius), np.int64).reshape(-1, 2)
        rows = np.concatenate([links, table[split]])
        blocks = np.concatenate([np.zeros(len(links), np.int64), -(-2 * sizes[split] // (most or 1))])
        return pa.record_batch([pa.array(c) for c in (*rows.T, blocks)], names=["u", "v", "blocks"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            if not len(batch):
                continue
            held.append(np.stack([batch.column(i).to_numpy() for i in (0, 1)], axis=1))
            last = held[-1][-1, 0]
            if held[0][0, 0] != last:  # all but the last key are complete
                table = np.concatenate(held)
                cut = int(np.flatnonzero(table[:, 0] != last)[-1]) + 1
                yield found(table[:cut])
                held = [table[cut:]]
        if held:
            yield found(np.concatenate(held))

    by_key = keyed.select("key", "fingerprint").repartition("key").sortWithinPartitions("key")
    return by_key.mapInArrow(compared, "u long, v long, blocks long")


def _links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``u``, ``v`` between different fingerprints within ``radius`` bits, enough to connect them all.

    The rows of a large key are dealt into blocks, and each two blocks meet in
    a task of their own.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(m).alias("mask")) for i, m in enumerate(_band_masks(radius))])
    keyed = distinct.select("fingerprint", F.explode(masks).alias("choice")).select(
        F.xxhash64("choice.i", F.col("fingerprint").bitwiseAND(F.col("choice.mask"))).alias("key"), "fingerprint"
    )
    compared = _compare(keyed, radius, KEY_ROWS).checkpoint()
    block = F.pmod(F.xxhash64("v"), "blocks")
    large = compared.where("blocks > 0").select("u", "v", block.alias("own"), F.explode(F.expr("sequence(0L, blocks - 1)")).alias("other"))
    two_blocks = F.xxhash64("u", F.least("own", "other"), F.greatest("own", "other"))
    rest = _compare(large.select(two_blocks.alias("key"), F.col("v").alias("fingerprint")), radius, None)
    return compared.where("blocks = 0").unionByName(rest).select("u", "v")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    radius: int = 2,
) -> DataFrame:
    """Group documents whose SimHash fingerprints chain together within ``radius`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links, the row's own
    included. Texts without a word, null included, have fingerprint 0 and link
    like any other. A null id counts only where a group has no other. Repeated
    rows each come back. Other columns are not read; an empty table gives no
    rows.

    Copies collapse to one fingerprint before any comparison, so a group of
    copies of any size costs one row. Fingerprints that share a key differ in
    at most two of six bands, which bounds a key's distinct rows at 2^22; a
    task compares at most about ``KEY_ROWS`` of them.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = hashed.groupBy("fingerprint").agg(F.min(id_col).alias("least_id"))
    member = connected_components(_links(distinct, radius))
    placed = distinct.join(member, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    named = placed.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = placed.join(named, "component").select("fingerprint", "component_id")
    return hashed.join(groups, "fingerprint").select(id_col, "fingerprint", "component_id")
