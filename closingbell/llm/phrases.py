"""Find collocations: phrases whose words stand together more often than chance would have it.

Frequent words get numbers, and every text is stored once as a sequence of
them, with 0 where a phrase cannot go on. Two looks then give exact counts:

1. Candidates grow by one word at a time. A phrase can only be frequent if the
   phrases without its last and without its first word are, so a longer one is
   looked for only where two frequent ones overlap.
2. The candidates become double-array tries, which are broadcast. All positions
   of a text step through the trie together, one word after the other, and each
   phrase's final state counts how many positions reach it.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.rows import numbered, utf8_values
from closingbell.tables import shared_work_dir

#: Marks between which phrases lie; a line break stands for any of them.
_MARKS = b".,;:!?\x0a\x0b\x0c\x0d"
_FOLDED = bytes(0x0A if c in _MARKS else 0x20 if c == 9 else c for c in range(256)).lower()
#: Word numbers in which pairs are looked for and phrases counted at a time, and different words counted at a time.
PAIR_SHARD, PHRASE_SHARD, COUNTED_WORDS = 1 << 22, 1 << 20, 1 << 18
#: Phrases whose counts make up one row when tasks hand them on.
COUNTS_IN_ROW = 1 << 15
#: Words and phrases that are broadcast at a time; more of them take another pass over the texts.
BROADCAST_WORDS, BROADCAST_PHRASES, BROADCAST_PAIRS = 1 << 19, 1 << 18, 1 << 22
#: Parts in which the phrases of one language are ranked before the best of all parts are.
RANKED_PARTS = 64
UNKNOWN_LANGUAGE = "und"
#: Words are numbered big-endian in stored phrases, so that SQL can take them apart.
PHRASE_CODES = np.dtype(">i4")


def _tokens(text: bytes | None) -> list[bytes]:
    """The words of a text, line breaks between its pieces, and empty strings."""
    return (text or b"").translate(_FOLDED).replace(b"\n", b" \n ").split(b" ")


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word`` and ``n``: how often each word occurs in the texts of each language."""

    def rows(counts: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            del words[b""], words[b"\n"]
            columns = [pa.repeat(pa.scalar(lang), len(words)), pa.array(words.keys(), pa.binary())]
            yield pa.record_batch([*columns, pa.array(words.values(), pa.int64())], names=["lang", "word", "n"])
        counts.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for at in range(0, len(batch), 500):
                some = batch.slice(at, 500)
                for lang, text in zip(some.column(0).to_pylist(), utf8_values(some.column(1))):
                    counts[lang].update(_tokens(text))
                    if sum(map(len, counts.values())) > COUNTED_WORDS:
                        yield from rows(counts)
        yield from rows(counts)

    return texts.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def encode_words(texts: DataFrame, words: DataFrame, n_words: int) -> DataFrame:
    """Store each text as word numbers, ``codes``; 0 stands for a border or any other words."""
    spark, coded = texts.sparkSession, texts.withColumn("codes", F.lit(None).cast("binary"))
    for first in range(0, max(n_words, 1), BROADCAST_WORDS):
        known: dict[str, dict[bytes, int]] = defaultdict(dict)
        for lang, word, code in words.where(F.col("code").between(first + 1, first + BROADCAST_WORDS)).select(
            "lang", "word", "code"
        ).toLocalIterator():
            known[lang][bytes(word)] = code
        coded = _encode(spark, coded, dict(known), last=first + BROADCAST_WORDS >= n_words)
    return coded.select("codes")


def _encode(spark: SparkSession, coded: DataFrame, known: dict[str, dict[bytes, int]], last: bool) -> DataFrame:
    """Fill in the numbers of the ``known`` words; the ``last`` call drops texts and repeated zeros."""
    shared = spark.sparkContext.broadcast(known)

    def codes_of(lang: str, text: bytes | None, before: bytes | None) -> bytes:
        numbers = shared.value.get(lang, {})
        codes = np.array([numbers.get(t, 0) for t in _tokens(text) if t] + [0], np.int32)
        if before is not None:
            codes = np.maximum(codes, np.frombuffer(before, np.int32))
        if last:
            codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
        return codes.tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                langs, texts, before = batch.slice(at, 500).columns
                codes = pa.array(map(codes_of, langs.to_pylist(), utf8_values(texts), before.to_pylist()), pa.binary())
                texts = pa.nulls(len(texts), pa.string()) if last else texts
                yield pa.record_batch([langs, texts, codes], names=["lang", "text", "codes"])

    folder = shared_work_dir(spark, "word-numbers")
    coded.mapInArrow(encode, "lang string, text string, codes binary").write.parquet(folder)
    return spark.read.parquet(folder)


def _in_shards(coded: DataFrame, total: int) -> DataFrame:
    """Texts of about one pair shard per task, so that few tasks report the same phrase."""
    return coded.coalesce(ceil(total / PAIR_SHARD) or 1)


def _n_codes(coded: DataFrame) -> int:
    return (coded.agg(F.sum(F.octet_length("codes"))).first()[0] or 0) // 4


def _shards(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[np.ndarray]:
    """The word numbers of a task's texts, ``most`` or a little more at a time; every text ends with a 0."""
    waiting, size = [], 0
    for batch in batches:
        for codes in batch.column(0).to_pylist():
            waiting.append(codes)
            size += len(codes) // 4
            if size >= most:
                yield np.frombuffer(b"".join(waiting), np.int32)
                waiting, size = [], 0
    if waiting:
        yield np.frombuffer(b"".join(waiting), np.int32)


def _packed(numbers: np.ndarray) -> bytes:
    """Ascending numbers as differences, all first bytes before all second ones: these compress well."""
    return np.diff(numbers, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel().cumsum()


def _summed(pairs: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different pairs in ascending order, and the sum of each one's ``times``."""
    order = np.argsort(pairs, kind="stable")
    pairs = pairs[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(times[order], first) if len(first) else times


def frequent_pairs(coded: DataFrame, least: int) -> DataFrame:
    """The pairs of neighbouring numbers that occur ``least`` times: ``pair``, the first one in its upper half.

    Each shard hands on all its pairs, dealt by a hash to about as many parts as
    there are shards. What is handed on grows no faster than the texts, and a
    pair reaches its part once from each shard, however frequent it is.
    """
    total = _n_codes(coded)
    n_parts = ceil(total / PAIR_SHARD) or 1

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for codes in _shards(batches, PAIR_SHARD // 2):
            at = np.flatnonzero((codes[:-1] > 0) & (codes[1:] > 0))
            pairs = codes[at].astype(np.int64) << 32 | codes[at + 1]
            pairs.sort()
            first = np.flatnonzero(np.diff(pairs, prepend=-1))
            pairs, times = pairs[first], np.diff(first, append=len(pairs)).astype(np.int32)
            part = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(n_parts)
            order = np.argsort(part, kind="stable")
            parts, starts = np.unique(part[order], return_index=True)
            some = np.split(order, starts[1:]) if len(parts) else []
            columns = [
                pa.array(parts.astype(np.int64)),
                pa.array([_packed(pairs[i]) for i in some], pa.binary()),
                pa.array([times[i].tobytes() for i in some], pa.binary()),
            ]
            yield pa.record_batch(columns, names=["part", "pairs", "times"])

    def add_up(part: pa.Table) -> pa.Table:
        pairs = np.concatenate([_unpacked(p) for p in part["pairs"].to_pylist()])
        times = np.concatenate([np.frombuffer(t, np.int32) for t in part["times"].to_pylist()])
        pairs, sums = _summed(pairs, times.astype(np.int64))
        return pa.table({"pair": pairs[sums >= least]})

    reported = _in_shards(coded, total).mapInArrow(report, "part long, pairs binary, times binary")
    return reported.groupBy("part").applyInArrow(add_up, "pair long")


def number_pairs(coded: DataFrame, pairs: DataFrame, n_pairs: int) -> DataFrame:
    """Replace each number by that of the pair which starts there, its ``place`` plus 1, or by 0.

    ``place`` counts the ``pairs`` in ascending order.
    """
    spark, coded = coded.sparkSession, coded.select("codes", F.lit(None).cast("binary").alias("numbers"))
    for first in range(0, n_pairs, BROADCAST_PAIRS):
        some = pairs.where(F.col("place").between(first, first + BROADCAST_PAIRS - 1)).orderBy("place")
        shared = spark.sparkContext.broadcast(some.select("pair").toArrow()["pair"].to_numpy())
        last = first + BROADCAST_PAIRS >= n_pairs

        def number(batches: Iterator[pa.RecordBatch], shared=shared, first=first, last=last) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for some in _slices(batches):
                joined = b"".join(some.column(0).to_pylist())
                codes = np.frombuffer(joined, np.int32).astype(np.int64)
                keys = np.append(codes[:-1] << 32 | codes[1:], -1)
                at = np.searchsorted(known, keys).clip(max=len(known) - 1)
                numbers = np.where(known[at] == keys, first + at + 1, 0).astype(np.int32)
                if some.column(1).null_count == 0:
                    numbers = np.maximum(numbers, np.frombuffer(b"".join(some.column(1).to_pylist()), np.int32))
                if last:
                    joined, numbers = None, numbers[np.append(True, (numbers[1:] != 0) | (numbers[:-1] != 0))]
                columns = [pa.array([joined], pa.binary()), pa.array([numbers.tobytes()])]
                yield pa.record_batch(columns, names=["codes", "numbers"])

        folder = shared_work_dir(spark, "pair-numbers")
        coded.mapInArrow(number, "codes binary, numbers binary").write.parquet(folder)
        coded = spark.read.parquet(folder)
    return coded.select(F.col("numbers").alias("codes"))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose first column holds about ``PHRASE_SHARD`` numbers together."""
    for batch in batches:
        before = np.cumsum(pc.binary_length(batch.column(0)).to_numpy(), dtype=np.int64) // (4 * PHRASE_SHARD)
        starts = np.unique(before, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def frequent_phrases(coded: DataFrame, least: int, longest: int) -> DataFrame:
    """The phrases of 2 to ``longest`` words that occur ``least`` times: ``phrase``, its words' numbers.

    Two frequent phrases that start at neighbouring words make up one that is a word longer.
    """
    found = []
    for length in range(2, longest + 1):
        pairs = numbered(frequent_pairs(coded, least), F.col("pair")).checkpoint()
        if length == 2:
            phrases = pairs.select("place", F.unhex(F.lpad(F.hex("pair"), 16, "0")).alias("phrase"))
        else:
            start = found[-1].select((F.col("place") + 1).alias("left"), F.col("phrase").alias("start"))
            end = found[-1].select((F.col("place") + 1).alias("right"), F.expr(f"substring(phrase, {4 * length - 7})").alias("end"))
            halves = pairs.select("place", F.shiftright("pair", 32).alias("left"), F.expr("pair & 4294967295L").alias("right"))
            phrases = halves.join(start, "left").join(end, "right").select("place", F.concat("start", "end").alias("phrase"))
        found.append(phrases.checkpoint())
        n_pairs = pairs.count()
        if n_pairs == 0:
            break
        if length < longest:
            coded = number_pairs(coded, pairs, n_pairs)
    return reduce(DataFrame.unionByName, found).select("phrase")


class PhraseTrie:
    """A double-array trie over word numbers, each spelt as symbols of ``SYMBOL_BITS`` bits.

    The children of a state lie in a window of their own: child ``c`` of state
    ``s`` is ``base[s] + c``, if ``check`` names ``s`` there. Short symbols keep
    the windows narrow.
    """

    SYMBOL_BITS = 5

    def __init__(self, phrases: list[bytes]) -> None:
        words = [np.frombuffer(p, PHRASE_CODES) for p in phrases]
        lengths = np.array([len(w) for w in words])
        self.longest = int(lengths.max())
        spelt = np.zeros((len(words), self.longest), np.int64)
        spelt[np.arange(self.longest) < lengths[:, None]] = np.concatenate(words)
        bits = self.SYMBOL_BITS
        self.shifts = range((int(spelt.max()).bit_length() - 1) // bits * bits, -1, -bits)
        node, parents, symbols = np.zeros(len(words), np.int64), [np.array([-1])], [np.array([0])]
        n_nodes = 1
        for place in range(self.longest):
            going = np.flatnonzero(lengths > place)
            for shift in self.shifts:
                symbol = spelt[going, place] >> shift & (1 << bits) - 1
                found, which = np.unique(node[going] << bits | symbol, return_inverse=True)
                parents.append(found >> bits)
                symbols.append(found & (1 << bits) - 1)
                node[going] = n_nodes + which
                n_nodes += len(found)
        parent, symbol = np.concatenate(parents), np.concatenate(symbols)
        low, high = np.full(n_nodes, 1 << bits), np.full(n_nodes, -1)
        np.minimum.at(low, parent[1:], symbol[1:])
        np.maximum.at(high, parent[1:], symbol[1:])
        width = np.maximum(high - low + 1, 0)
        base = (1 << bits) + np.cumsum(width) - width - low
        state = np.concatenate([[0], base[parent[1:]] + symbol[1:]])
        size = int(state.max()) + 2 * (1 << bits)
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.base[state] = np.where(width > 0, base, 0)
        self.check[state[1:]] = state[parent[1:]]
        self.number = np.zeros(size, np.int32)  # of the phrase that ends in a state, from 1
        self.number[state[node]] = np.arange(1, len(words) + 1)
        self.n_phrases = len(words)

    def count(self, codes: np.ndarray) -> np.ndarray:
        """How often each phrase occurs in a sequence of word numbers that ends with 0."""
        counts = np.zeros(self.n_phrases + 1, np.int64)
        at = np.flatnonzero(codes)
        state = np.zeros(len(at), np.int64)
        for _ in range(self.longest):
            words = codes[at]
            for shift in self.shifts:
                reached = self.base[state] + (words >> shift & (1 << self.SYMBOL_BITS) - 1)
                going = np.flatnonzero(self.check[reached] == state)
                at, words, state = at[going], words[going], reached[going]
            counts += np.bincount(self.number[state], minlength=self.n_phrases + 1)
            going = np.flatnonzero(codes[at + 1])  # a live position holds a word, so one more follows it
            at, state = at[going] + 1, state[going]
        return counts[1:]


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the counts that tasks found for the same phrases, and give each phrase its own row."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for first, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sums[first] = sums.get(first, 0) + np.frombuffer(counts, np.int64)
    for first, counts in sums.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch([pa.array(first + seen), pa.array(counts[seen])], names=["place", "a"])


def count_phrases(coded: DataFrame, proposed: DataFrame) -> DataFrame:
    """The exact number of occurrences, ``a``, of every proposed ``phrase``."""
    spark = coded.sparkSession
    phrases = numbered(proposed, F.col("phrase")).checkpoint()
    coded, folder = _in_shards(coded, _n_codes(coded)), shared_work_dir(spark, "phrase-counts")
    for first in range(0, max(phrases.count(), 1), BROADCAST_PHRASES):
        some = phrases.where(F.col("place").between(first, first + BROADCAST_PHRASES - 1)).orderBy("place")
        listed = some.select("phrase").toArrow()["phrase"].to_pylist()
        trie = spark.sparkContext.broadcast(PhraseTrie(listed) if listed else None)

        def count(batches: Iterator[pa.RecordBatch], trie=trie, first=first) -> Iterator[pa.RecordBatch]:
            if trie.value is None:
                return
            counts = np.zeros(trie.value.n_phrases, np.int64)
            for codes in _shards(batches, PHRASE_SHARD):
                counts += trie.value.count(codes)
            places = range(0, len(counts), COUNTS_IN_ROW)
            rows = [counts[at : at + COUNTS_IN_ROW].tobytes() for at in places]
            yield pa.record_batch([pa.array([first + at for at in places]), pa.array(rows)], names=["first", "counts"])

        per_task = coded.mapInArrow(count, "first long, counts binary").repartition("first")
        per_task.mapInArrow(_added_up, "place long, a long").write.mode("append").parquet(folder)
    return phrases.join(spark.read.parquet(folder), "place").select("phrase", "a")


def _weakest_cuts(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Add ``l``, ``r``, ``n`` and ``score`` of the cut in two that scores least, and the phrase's ``lang``.

    The products may pass 64 bits, so they are decimals.
    """
    code = F.to_binary(F.lpad(F.hex("code"), 8, "0"), F.lit("hex"))
    counts = phrases.select("phrase", "a").unionByName(words.select(code.alias("phrase"), F.col("n").alias("a")))
    languages = words.select(code.alias("first"), "lang", F.col("n_all").alias("n"))
    cuts = (
        phrases.withColumn("k", F.explode(F.expr("sequence(1, octet_length(phrase) div 4 - 1)")))
        .withColumn("left", F.expr("substring(phrase, 1, 4 * k)"))
        .withColumn("right", F.expr("substring(phrase, 4 * k + 1)"))
        .withColumn("first", F.expr("substring(phrase, 1, 4)"))
        .join(counts.select(F.col("phrase").alias("left"), F.col("a").alias("l")), "left")
        .join(counts.select(F.col("phrase").alias("right"), F.col("a").alias("r")), "right")
        .join(languages, "first")
    )
    exact = {name: f"cast({name} as decimal(17, 0))" for name in "alnr"}
    score = F.expr("(1000 * {a} * {n}) div ({l} * {r})".format(**exact))
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    best = cuts.groupBy("phrase", "a", "lang", "n").agg(weakest)
    return best.select("phrase", "a", "lang", "n", "cut.l", "cut.r", "cut.score")


def _spelt_out(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """Replace the word numbers in ``phrase`` by the words, joined by spaces."""
    places = F.expr("transform(sequence(1, octet_length(phrase), 4), i -> conv(hex(substring(phrase, i, 4)), 16, 10))")
    each = phrases.select("phrase", F.posexplode(places).alias("at", "code")).withColumn("code", F.col("code").cast("long"))
    in_order = F.array_sort(F.collect_list(F.struct("at", F.col("word").cast("string").alias("word"))))
    texts = each.join(words.select("code", "word"), "code").groupBy("phrase").agg(in_order.alias("words"))
    spelt = texts.select("phrase", F.array_join("words.word", " ").alias("text"))
    return phrases.join(spelt, "phrase").drop("phrase").withColumnRenamed("text", "phrase")


def mine_phrases(
    docs: DataFrame,
    least: int = 100,
    longest: int = 5,
    covered_percent: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Score the phrases of 2 to ``longest`` words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase``, ``a`` (its occurrences), ``l`` and ``r``
    (those of its two parts), ``n`` (all words of the language) and ``score``,
    ``1000 * a * n / (l * r)`` rounded down, for the cut in two parts that
    scores least. A phrase is left out if a longer one covers
    ``covered_percent`` % of its occurrences.

    Letters A to Z count in lower case, and a phrase never crosses one of
    ``.,;:!?`` or a line break. A null text has no words, a null language is
    ``und``. Repeated rows count each time. An empty table gives no rows. Other
    columns are not read, so their names may be anything.

    Tasks hold some millions of words at a time, and tries and word lists are
    broadcast in parts of fixed size. No task gathers a language or a word.
    """
    lang = F.coalesce(F.col(lang_col), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), F.col(text_col).alias("text"))
    folder = shared_work_dir(docs.sparkSession, "word-counts")
    count_words(texts).write.parquet(folder)
    counted = docs.sparkSession.read.parquet(folder)
    totals = counted.groupBy("lang").agg(F.sum("n").alias("n_all"))
    frequent = numbered(counted.where(F.col("n") >= least), F.desc("n"), F.col("lang"), F.col("word"))
    words = frequent.select("lang", "word", "n", (F.col("place") + 1).alias("code")).join(totals, "lang").checkpoint()
    coded = encode_words(texts, words, words.count())
    counts = count_phrases(coded, frequent_phrases(coded, least, longest)).checkpoint()
    longer = counts.where("octet_length(phrase) > 8")
    inside = longer.select("a", F.expr("substring(phrase, 5)").alias("phrase")).unionByName(
        longer.select("a", F.expr("substring(phrase, 1, octet_length(phrase) - 4)").alias("phrase"))
    )
    covered = inside.groupBy("phrase").agg(F.max("a").alias("longer_a"))
    scored = _weakest_cuts(counts, words).join(covered, "phrase", "left")
    alone = F.coalesce(F.col("longer_a") * 100 < F.col("a") * covered_percent, F.lit(True))
    return _spelt_out(scored.where(alone).drop("longer_a"), words)


def best_phrases(phrases: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of each language, with their ``rank``, from 1.

    Each language is first ranked in parts, so that no task sorts all its phrases.
    """
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    best = phrases.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= most)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most)
