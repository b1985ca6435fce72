"""Draw the documents that resemble a target collection, by importance resampling.

Texts are described by how often their word n-grams fall into a fixed number
of hash buckets. A bucket gains weight when the target uses it more than the
documents do. Documents are drawn without replacement in proportion to their
weight, by adding Gumbel noise to it and keeping the highest sums.

N-grams are found by one overlapping regular expression scan of the text, in
which each run of separators has become one space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.llm.rows import numbered, utf8_values
from closingbell.tables import ensure_checkpoint_dir, shared_work_dir

#: What every byte of a text becomes: letters and digits stay, in lower case, as do bytes beyond ASCII; others separate.
_FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)).lower()
SEED = 2024


class NgramBuckets:
    """Hashes all n-grams of up to ``longest`` words of a text into ``buckets``."""

    def __init__(self, longest: int, buckets: int) -> None:
        self.longest, self.buckets = longest, buckets
        self.kind = np.dtype(np.uint16 if buckets <= 1 << 16 else np.uint32)

    def patterns(self) -> list[regex.Pattern]:
        """One pattern per length; a match starts and ends at a word's borders."""
        return [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % more, regex.ASCII) for more in range(self.longest)]

    def of_texts(self, texts: list[bytes | None]) -> Iterator[tuple[int, np.ndarray]]:
        """For every text its number of words and the bucket of each n-gram."""
        patterns, matched = self.patterns(), itemgetter(0)
        for text in texts:
            words = (text or b"").translate(_FOLDED).split()
            spaced = b" ".join(words)
            found = [
                np.fromiter(map(crc32, map(matched, p.finditer(spaced, overlapped=True))), np.uint32) for p in patterns
            ]
            yield len(words), (np.concatenate(found) % self.buckets).astype(self.kind)

    def store(self, texts: DataFrame, id_col: str, text_col: str) -> DataFrame:
        """Scan every text once and store ``id_col``, ``n_words`` and the buckets of its n-grams."""

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = list(self.of_texts(utf8_values(batch.column(1))))
                sizes = pa.array([n for n, _ in found], pa.int64())
                grams = pa.array([g.tobytes() for _, g in found], pa.binary())
                yield pa.record_batch([batch.column(0), sizes, grams], names=[id_col, "n_words", "ngrams"])

        spark = texts.sparkSession
        kind = texts.select(id_col).schema[0].dataType.simpleString()
        scanned = texts.select(id_col, text_col).mapInArrow(scan, f"`{id_col}` {kind}, n_words long, ngrams binary")
        folder = shared_work_dir(spark, "ngrams")
        scanned.write.parquet(folder)
        return spark.read.parquet(folder)

    def counts(self, stored: DataFrame) -> np.ndarray:
        """How many n-grams of all stored texts fall into each bucket."""

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(self.buckets, np.int64)
            for batch in batches:
                for grams in batch.column(0).to_pylist():
                    total += np.bincount(np.frombuffer(grams, self.kind), minlength=self.buckets)
            used = np.flatnonzero(total)
            yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

        per_task = stored.select("ngrams").mapInArrow(count, "bucket long, n long")
        counts = np.zeros(self.buckets, np.int64)
        for bucket, n in per_task.groupBy("bucket").agg(F.sum("n")).collect():  # at most one row per bucket
            counts[bucket] = n
        return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's smoothed share in the target and in the documents, rounded down."""
    size = len(documents)
    all_documents, all_target = float(documents.sum() + size), float(target.sum() + size)
    shares = zip((target + 1.0) * all_documents, (documents + 1.0) * all_target)
    return np.array([math.floor(1000 * math.log(t / d)) for t, d in shares], np.int64)


def _noise(row_id: Column) -> Column:
    """Gumbel noise in thousandths, the same on every run: it comes from a hash of the id."""
    text = F.concat(F.lit(f"{SEED}:"), F.coalesce(row_id.cast("string"), F.lit("null")))
    draw = F.conv(F.substring(F.sha2(text.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    return F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))


def resample_to_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draw ``percent`` % of the documents of at least ``least_words`` words, those nearest to the ``target`` texts.

    Returns one row per input row: ``id_col``, ``n_words``, ``n_features`` (its
    n-grams), ``weight``, ``score`` (weight plus noise) and ``rank``, from 1 in
    the order drawn and null for documents left out. Equal scores go to the
    smaller id, a null id last.

    A null or empty text has no n-grams and weight 0. Rows with one id share
    their noise. An empty target makes rare words gain; an empty table gives no
    rows. Other columns are not read, so their names may be anything.

    Texts are scanned once and never shuffled. The driver and the tasks hold one
    number per bucket, however many documents there are.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ngrams = NgramBuckets(longest, buckets)
    stored = ngrams.store(docs, id_col, text_col)
    wanted = ngrams.store(target.select(F.lit(0).alias("text_id"), text_col), "text_id", text_col)
    shared = spark.sparkContext.broadcast(bucket_gains(ngrams.counts(stored), ngrams.counts(wanted)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(grams, ngrams.kind) for grams in batch.column(2).to_pylist()]
            sizes = pa.array([len(g) for g in found], pa.int64())
            weights = pa.array([int(shared.value[g].sum()) for g in found], pa.int64())
            columns = [batch.column(0), batch.column(1), sizes, weights]
            yield pa.record_batch(columns, names=[id_col, "n_words", "n_features", "weight"])

    kind = stored.schema[0].dataType.simpleString()
    weighed = stored.mapInArrow(weigh, f"`{id_col}` {kind}, n_words long, n_features long, weight long")
    scored = weighed.withColumn("score", F.col("weight") + _noise(F.col(id_col))).checkpoint()
    long_enough = F.col("n_words") >= least_words
    drawn = scored.where(long_enough).count() * percent // 100
    placed = numbered(scored, long_enough.desc(), F.desc("score"), F.col(id_col).asc_nulls_last())
    return placed.withColumn("rank", F.when(F.col("place") < drawn, F.col("place") + 1)).drop("place")
