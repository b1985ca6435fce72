"""Text operators against brute-force versions, exact round trips and held-out accuracy, on rows made up here."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from closingbell.llm import jobs, quality_rules, repeated_passages, simhash
from closingbell.llm.bpe import Vocabulary, encode_documents
from closingbell.llm.components import connected_components
from closingbell.llm.language_id import identify_languages, learn_profiles
from closingbell.llm.license_scan import TEMPLATES, LicenseIndex, scan_licenses
from closingbell.llm.quality_model import learn_quality, score_quality
from closingbell.llm.repeated_passages import cut_repeated_passages
from closingbell.llm.rows import WORD_PATTERN, with_row_key, word_count
from closingbell.llm.simhash import fingerprint, near_duplicates
from closingbell.llm.source_mix import mix_sources

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
# An extra column whose name clashes with results and with names used inside the operators.
SCHEMA = "doc_id long, text string, lang string, source string, score double, size string, copies string, chunk int"


def documents(spark, texts, sources=("a",), languages=(None,)):
    rows = [
        (i, t, languages[i % len(languages)], sources[i % len(sources)], 0.5, "x", "y", 1) for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, one word, only signs, unusual spaces, beyond the basic plane, very long, repeated."""
    return [None, "", " \n\t ", "word", "?!.", "a\x1cb \x85 c d", "🙂 日本語 é́", "long " * 60_000, "x" * 90_000, "", "word"]


def random_passages(seed, n):
    rnd = random.Random(seed)
    shared = [" ".join(rnd.choice("abcdef") + rnd.choice("xyz") for _ in range(60)) for _ in range(3)]

    def piece():
        if rnd.random() < 0.5:
            return f"w{rnd.randrange(60)}"
        at = rnd.randrange(40)
        return shared[rnd.randrange(3)][at : at + rnd.randrange(180)]

    return [" \t".join(piece() for _ in range(rnd.randrange(25))) for _ in range(n)]


@pytest.fixture(scope="module")
def vocabulary_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE)


def test_ids_equal_those_of_the_tokenizers_library(spark, vocabulary_path):
    from tokenizers import Tokenizer

    rng = np.random.default_rng(4)
    texts = odd_texts() + ["<|endoftext|>a<|endoftext|><|endoftext|>", "it's  we'll\n\n  x", "a" * 700]
    texts += ["".join(map(chr, rng.integers(1, 0x3000, 60))) for _ in range(200)]
    texts += ["".join(rng.choice(list("aehinrt s'"), 80)) for _ in range(200)]
    reference = Tokenizer.from_file(vocabulary_path)
    rows = encode_documents(documents(spark, texts), Vocabulary.from_json(vocabulary_path)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode(text, add_special_tokens=False).ids
        assert row.decoded == text


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORDS(words)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_near_duplicates_equal_all_pairs(spark):
    rnd = random.Random(2)
    texts = odd_texts()
    for _ in range(40):
        words = [f"w{rnd.randrange(400)}" for _ in range(150)]
        for _ in range(rnd.randrange(1, 6)):
            texts.append(" ".join(words).upper() if rnd.random() < 0.3 else " ".join(words))
            words[rnd.randrange(150)] = "changed"
    prints = [plain_fingerprint(t) for t in texts]
    assert [fingerprint(t.encode() if t is not None else None) for t in texts] == prints
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= 2:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.fingerprint, r.component_id) for r in rows) == list(
        zip(range(len(texts)), prints, group, strict=True)
    )


@pytest.mark.parametrize("key_rows", [8, 1 << 14])
def test_large_families_of_near_fingerprints_link_like_all_pairs(spark, monkeypatch, key_rows):
    monkeypatch.setattr(simhash, "KEY_ROWS", key_rows)
    rnd = random.Random(5)
    values = {0, -1} | {sum(1 << b for b in rnd.sample(range(20), rnd.randrange(6))) for _ in range(400)}
    values |= {v << 40 for v in range(1, 200)}  # neighbours chain together under few keys
    parent = {v: v for v in values}
    for a, b in combinations(sorted(values), 2):
        if ((a ^ b) & (2**64 - 1)).bit_count() <= 2 and parent[a] != parent[b]:
            old, new = max(parent[a], parent[b]), min(parent[a], parent[b])
            parent = {v: new if up == old else up for v, up in parent.items()}
    links = simhash._links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2)
    assert all(((r.u ^ r.v) & (2**64 - 1)).bit_count() <= 2 for r in links.collect())
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == parent


def test_equal_rows_get_keys_of_their_own(spark, scratch):
    equal = spark.range(0, 500, 1, 3).select(F.lit("same text").alias("text"))
    equal.write.parquet(f"{scratch}/equal")
    for rows in equal, spark.read.parquet(f"{scratch}/equal"):
        keyed = with_row_key(rows, "key")
        keys = {r.key for r in keyed.collect()}
        assert len(keys) == 500 and keys == {r.key for r in keyed.repartition(2).collect()}


def test_components_of_a_long_chain(spark):
    chain = spark.range(300).select(F.col("id").alias("u"), (F.col("id") + 1).alias("v"))
    rows = connected_components(chain.union(spark.createDataFrame([(900, 800), (5, 5)], "u long, v long"))).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(301), 0), 800: 800, 900: 800}
    assert len(rows) == 303


@pytest.mark.parametrize("chunk_words", [2_000, 1_000_000])
def test_cut_passages_equal_a_count_of_all_windows(spark, monkeypatch, chunk_words):
    monkeypatch.setattr(repeated_passages, "CHUNK_WORDS", chunk_words)
    texts = random_passages(3, 120) + odd_texts() + ["same " * 40]
    split = [WORDS(t or "") for t in texts]
    counts = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = {}
    for k, words in enumerate(split):
        gone = {j for i in range(len(words) - 34) if counts[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        expected[k] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    rows = cut_repeated_passages(documents(spark, texts), ["doc_id", "source"]).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, WORDS(r.text)) for r in rows} == expected
    assert all(r.text == (texts[r.doc_id] or "") for r in rows if not r.n_removed)


def test_quality_measures_equal_plain_counts(spark):
    texts = odd_texts() + random_passages(5, 80) + ["one\none\n\n\ntwo #$ |\none \none"]
    rows = quality_rules.judge_quality(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.id] or ""
        words, lines = WORDS(text), [line for line in text.split("\n") if WORDS(line)]
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        again = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars) == (len(words), sum(map(len, words)))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.n_repeat_words == len(again)
        assert row.base_failed == (len(words) < 20 or 100 * len(again) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_prose_with_vowel_signs_is_kept(spark):
    text = (
        "नदी के किनारे एक छोटा सा गाँव था जहाँ लोग सुबह जल्दी उठकर खेतों में काम करते थे। शाम को बच्चे पेड़ों के नीचे"
        " खेलते और बूढ़े अपनी पुरानी कहानियाँ सुनाते थे। बारिश के दिनों में सारी गलियाँ पानी से भर जाती थीं।"
    )
    assert [r.kept for r in quality_rules.judge_quality(documents(spark, [text, "12 34 5678 " * 3 + text[:9]])).collect()] == [True, False]


def test_order_of_rules_does_not_change_the_verdict(spark):
    measured = quality_rules.with_measures(documents(spark, random_passages(6, 60) + odd_texts()))
    rules = quality_rules.RULES
    assert set(quality_rules.order_rules(measured, rules)) == set(rules)
    verdicts = measured.select((quality_rules.rejected(rules) == quality_rules.rejected(rules[::-1])).alias("same"))
    assert verdicts.where("not same").count() == 0


def test_mix_meets_targets(spark):
    rnd = random.Random(1)
    texts = ["w " * rnd.randrange(1, 90) for _ in range(1500)] + [None, ""]
    sources = ("a",) * 6 + ("b", "c", "d", None)
    mixed = mix_sources(documents(spark, texts, sources)).select("doc.doc_id", "doc.source", "size", "source_size", "target", "copies")
    rows = mixed.collect()
    assert sorted(rows) == sorted(mix_sources(documents(spark, texts, sources).repartition(5)).select(*["doc.doc_id", "doc.source"], *mixed.columns[2:]).collect())
    assert {r.copies for r in rows} <= {0, 1, 2, 3} and len(rows) == len(texts)
    total = sum(r.size for r in rows)
    assert sum({r.source: r.target for r in rows}.values()) == pytest.approx(total)
    sizes, targets = {r.source: r.source_size for r in rows}, {r.source: r.target for r in rows}
    free = {s: 5 if s in ("a", "d") else 2 if s in ("b", None) else 1 for s in sizes if targets[s] < 3 * sizes[s]}
    assert len({round(targets[s] / w, 6) for s, w in free.items()}) == 1
    for source, target in targets.items():
        assert abs(sum(r.size * r.copies for r in rows if r.source == source) - target) <= 45


def test_mix_prefers_documents_of_greater_weight(spark):
    docs = documents(spark, ["w " * (5 + i % 7) for i in range(6000)], ("a", "b"))
    likelier = docs.withColumn("score", F.when(F.col("doc_id") % 4 < 2, 1.0).otherwise(4.0))
    rows = mix_sources(likelier, weight_col="score").select("doc.source", "doc.score", "size", "source_size", "target", "copies").collect()
    for source in ("a", "b"):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 6
        weighted_size = sum(r.size * r.score for r in own)
        for weight in (1.0, 4.0):
            copies = [r.copies for r in own if r.score == weight]
            assert np.mean(copies) == pytest.approx(own[0].target * weight / weighted_size, abs=0.05)


def languages(seed, n):
    """Texts in two made-up languages of different syllables."""
    rnd = random.Random(seed)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["shr", "eng", "olf", "ink"]}
    labels = [rnd.choice(["aa", "bb"]) for _ in range(n)]
    return labels, [" ".join("".join(rnd.choices(syllables[k], k=3)) for _ in range(12)) for k in labels]


def test_language_of_held_out_texts(spark):
    labels, texts = languages(7, 300)
    profiles = learn_profiles(spark.createDataFrame(list(enumerate(texts[:200])), "doc_id long, text string").withColumn(
        "lang", F.element_at(F.array(*map(F.lit, labels[:200])), F.col("doc_id").cast("int") + 1)))
    rows = identify_languages(documents(spark, texts + odd_texts()), profiles).collect()
    found = {r.doc_id: r.lang_pred for r in rows}
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == 300 + len(odd_texts())
    assert np.mean([found[i] == labels[i] for i in range(200, 300)]) > 0.97
    assert [found[300 + i] for i in range(5)] == ["und", "und", "und", found[303], "und"] and found[303] != "und"


def test_quality_of_held_out_texts(spark):
    rnd = random.Random(9)
    good = [rnd.random() < 0.7 for _ in range(900)]
    texts = [
        " ".join(rnd.choice(["the", "sea", "was", "calm,", "and", "quiet."]) + ("" if g else "!!$$") for _ in range(40)) for g in good
    ]
    docs = documents(spark, texts + odd_texts())
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good[:600])] + [(5000, None)], "doc_id long, quality int")
    rows = score_quality(docs, learn_quality(docs, labels)).collect()
    scores = {r.doc_id: r.score for r in rows}
    assert len(rows) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == good[i] for i in range(600, 900)]) > 0.95


def test_licences(spark):
    texts = [
        "Some text.\nReleased under the MIT license\nMore.",
        "licensed under the   APACHE license version 2.0 and more words that make this line much longer than the notice",
        "This work is licensed under a Creative Commons\nAttribution 4.0 International License.",
        "The MIT campus.",
        *odd_texts(),
    ]
    found = {r.doc_id: [x.license for x in r.licenses] for r in scan_licenses(documents(spark, texts)).collect()}
    assert found == {0: ["MIT"], 1: ["Apache-2.0"], 2: ["CC-BY-4.0"]} | {i: [] for i in range(3, len(texts))}


def test_licences_inside_other_text(spark):
    header = next(text for name, text in TEMPLATES if name == "GPL-3.0" and text.startswith("This program")).split()
    commented = "\n".join("# " + " ".join(header[i : i + 9]) for i in range(0, len(header), 9))
    texts = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Example. Licensed under the MIT License. See LICENSE for details.": ["MIT"],
        f"# Tool for tests\n#\n{commented}\n#\n# You should have received a copy.\n\nimport os": ["GPL-3.0"],
        "Code is licensed under the MIT License, texts are licensed under CC BY-SA 4.0, as said.": ["CC-BY-SA-4.0", "MIT"],
        "This work is licensed under a Creative\n\nCommons Attribution-ShareAlike 4.0 International License, see": ["CC-BY-SA-4.0"],
        "word " * 9_000 + "released under the MIT license" + " word" * 9_000: ["MIT"],
        "Under the terms of the agreement, the license of the pilot was released.": [],
    }
    rows = scan_licenses(documents(spark, list(texts))).collect()
    assert {r.doc_id: [x.license for x in r.licenses] for r in rows} == dict(enumerate(texts.values()))


def test_each_licence_is_told_from_its_relatives():
    index = LicenseIndex(TEMPLATES, 0.8)
    for name, text in TEMPLATES:
        assert index.scan(f"Some words before. {text} Some words after.") == [(name, 1.0)]
    covered = {"BSD-2-Clause", "ISC", "MPL-2.0", "LGPL-2.1", "AGPL-3.0", "GPL-2.0", "Unlicense", "CC0-1.0"}
    assert covered <= {name for name, _ in TEMPLATES}
    assert index.scan("Copyright 2020 Example. All rights reserved.") == [("LicenseRef-All-Rights-Reserved", 1.0)]


def test_empty_tables_give_empty_results(spark, vocabulary_path):
    none = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        encode_documents(none, Vocabulary.from_json(vocabulary_path)),
        near_duplicates(none),
        cut_repeated_passages(none, ["doc_id"]),
        quality_rules.judge_quality(none),
        mix_sources(none),
        identify_languages(none, learn_profiles(none)),
        score_quality(none, learn_quality(none, labels)),
        scan_licenses(none),
    ):
        assert result.collect() == []


@pytest.mark.parametrize("ids", [lambda i: None, lambda i: i % 10])
def test_mix_meets_targets_with_null_and_repeated_ids(spark, ids):
    rows = [(ids(i), "word " * (20 + i % 10), "ab"[i % 3 > 0]) for i in range(999)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    mixed = mix_sources(docs)
    taken = mixed.groupBy("doc.source").agg(F.sum(F.expr("size * copies")).alias("taken"), F.max("target").alias("target"))
    for row in taken.collect():
        assert abs(row.taken - row.target) <= 30


def test_words_are_counted_without_cutting_texts_into_words(spark):
    texts = ["", " \t ", "one", " two joined\x1fwords \x0b\x0c\r\nthree ", "\U0001d4d0 　 x", None]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    words = F.size(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)))
    both = docs.select(word_count(F.col("text")), F.when(F.col("text").isNull(), 0).otherwise(words))
    assert all(counted == cut for counted, cut in both.collect())
    plan = docs.select(word_count(F.col("text")))._jdf.queryExecution().toString()
    assert "regexp" not in plan
