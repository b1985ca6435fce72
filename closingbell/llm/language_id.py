"""Language identification by rank-order profiles of character n-grams.

A language's profile is the ranking of its most frequent n-grams. A document's
own ranking is compared with each profile: every n-gram counts by how far out
of place it is, and one that the profile lacks counts as far as possible. The
language with the least sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.rows import utf8_values

#: Longest n-gram, n-grams ranked per document and per profile, and documents learned from per language, about.
GRAM_CHARS, RANKED, DOCS_PER_LANGUAGE = 3, 400, 1000
#: Characters whose n-grams are sorted at a time; a bound on memory for very long texts.
SLICE_CHARS = 1 << 20
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: bytes | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers, and how often each occurs.

    Letters are lower-cased; a run of other characters is one space, code 0.
    """
    points = np.frombuffer((text or b"").decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    points = np.where(_letters()[points], points, 0)
    points = np.concatenate([[0], points, [0]]).astype(np.int64)
    points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])]
    found, counts = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for at in range(0, len(points), SLICE_CHARS):
        some = points[at : at + SLICE_CHARS + GRAM_CHARS - 1]
        grams, codes = some[: SLICE_CHARS], []
        for n in range(GRAM_CHARS):
            if n:
                grams = grams[: len(some) - n] << 21 | some[n : n + SLICE_CHARS]
            codes.append(grams[grams != 0])
        grams, times = np.unique(np.concatenate(codes), return_counts=True)
        found.append(grams)
        counts.append(times)
    if len(found) == 2:
        return found[1], counts[1]
    grams, where = np.unique(np.concatenate(found), return_inverse=True)
    return grams, np.bincount(where, np.concatenate(counts), len(grams)).astype(np.int64)


def ranking(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by number."""
    return grams[np.argsort(-counts, kind="stable")[:RANKED]]


@dataclass
class Profiles:
    """Languages and, for every n-gram in one of their profiles, its rank in each (``RANKED`` where it lacks it)."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray

    @classmethod
    def from_rows(cls, rows: list[tuple[str, int, int]]) -> Profiles:
        """Build from rows of language, n-gram and rank."""
        languages = sorted({r[0] for r in rows})
        grams = np.unique(np.array([r[1] for r in rows], np.int64))
        ranks = np.full((len(grams), len(languages)), RANKED, np.int32)
        for language, gram, rank in rows:
            ranks[np.searchsorted(grams, gram), languages.index(language)] = rank
        return cls(languages, grams, ranks)

    def predict(self, text: bytes | None) -> tuple[str, float]:
        """The closest language and how close it is: 1 for the profile's own ranking, 0 for nothing in common."""
        own = ranking(*gram_counts(text))
        if not len(own) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where((self.grams[at] == own)[:, None], self.ranks[at], RANKED)
        places = np.arange(len(own))[:, None]
        distances = np.where(ranks < RANKED, np.abs(ranks - places), RANKED).sum(axis=0)
        best = int(np.argmin(distances))
        return self.languages[best], 1.0 - float(distances[best]) / (RANKED * len(own))


def learn_profiles(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Profiles:
    """Learn a profile per language from the labelled rows of ``docs``.

    About ``DOCS_PER_LANGUAGE`` documents of each language are used, chosen by
    a hash of their id, so reruns agree. Rows without a language, and those
    without an id when a language has more rows than that, are left out.
    """
    labelled = docs.where(F.col(lang_col).isNotNull())
    sizes = dict(labelled.groupBy(lang_col).count().collect())
    if not sizes:
        return Profiles([], np.empty(0, np.int64), np.empty((0, 0), np.int32))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, DOCS_PER_LANGUAGE / n))])
    by_id = F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) / 1_000_000
    draw = F.when(F.col(id_col).isNotNull(), by_id).otherwise(1 - 1e-9)  # below a share of 1 only
    chosen = labelled.where(draw < F.element_at(shares, F.col(lang_col)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, text in zip(batch.column(0).to_pylist(), utf8_values(batch.column(1)), strict=True):
                grams, counts = gram_counts(text)
                yield pa.record_batch([pa.array([language] * len(grams), pa.string()), grams, counts], ["lang", "gram", "n"])

    counted = chosen.select(lang_col, text_col).mapInArrow(count, "lang string, gram long, n long")
    totals = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    ranked = totals.withColumn("rank", rank).where(F.col("rank") < RANKED)
    return Profiles.from_rows([tuple(r) for r in ranked.select("lang", "gram", "rank").collect()])


def identify_languages(docs: DataFrame, profiles: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: ``id_col``, ``lang_pred`` (``und`` for null
    and for texts without a letter) and ``score`` from 0 to 1. Only the text is
    looked at. Equal distances go to the first language by code point. An empty
    table gives no rows.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [profiles.predict(text) for text in utf8_values(batch.column(1))]
            languages, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            yield pa.record_batch([batch.column(0), languages, scores], [id_col, "lang_pred", "score"])

    kind = docs.select(id_col).schema[0].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(predict, f"`{id_col}` {kind}, lang_pred string, score double")
