"""The ready-made text jobs against plain versions, on small tables made up here."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from closingbell.llm import jobs

WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall
A_TO_Z = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(3)

    def prose(n):
        return " ".join("".join(rnd.choices("aeilnorst", k=rnd.randrange(2, 8))) for _ in range(n)) + "."

    shared = prose(40)
    good = [prose(60) for _ in range(30)]
    odd = [None, "", " \n", "One", "ONE", "$$ ## <b>", "twice\ntwice\nonce", "é\x1c日本 🙂", "a b c " * 30]
    return [*odd, f"{prose(10)} {shared}", f"{shared}\t{prose(10)}", good[0], good[0].upper(), *good]


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    """documents, labels and embeddings as Parquet tables."""
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, "en" if i % 2 else None, f"s{i % 3}", len(text or "")) for i, text in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, i % 2, 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(df):
    rows = df.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_fingerprints_and_groups(spark, tables, texts):
    def fingerprint(text):
        words = WORDS((text or "").translate(A_TO_Z))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(text) for text in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2) for a in prints]
    got = by_id(jobs.near_duplicate_documents(spark, tables))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {
        i: (f"{p:016x}", group[i]) for i, p in enumerate(prints)
    }


def test_token_digests(spark, tables, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))
    for i, r in by_id(jobs.encoded_documents(spark, tables)).items():
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(decoded))


def test_repeated_passages_digests(spark, tables, texts):
    words = [WORDS(text or "") for text in texts]
    windows = Counter(tuple(w[i : i + 35]) for w in words for i in range(len(w) - 34))
    got = by_id(jobs.documents_without_repeats(spark, tables))
    for i, w in enumerate(words):
        cut = {k for at in range(len(w) - 34) if windows[tuple(w[at : at + 35])] > 1 for k in range(at, at + 35)}
        kept = " ".join(word for k, word in enumerate(w) if k not in cut)
        assert tuple(got[i])[1:4] == (len(w), len(cut), sha(kept))
    assert any(r.n_removed for r in got.values())


def test_quality_measures(spark, tables, texts):
    for i, r in by_id(jobs.judged_documents(spark, tables)).items():
        text = texts[i] or ""
        words, lines = WORDS(text), [line for line in text.split("\n") if WORDS(line)]
        windows = Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        repeated = {n for k in range(len(words) - 7) if windows[tuple(words[k : k + 8])] > 1 for n in range(k, k + 8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        measures = len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == measures
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept)


def test_held_out_folds_and_scores(spark, tables, texts):
    languages, quality = by_id(jobs.document_languages(spark, tables)), by_id(jobs.document_quality(spark, tables))
    for i, text in enumerate(texts):
        fold = crc32(str(i).encode())
        assert languages[i].held_out == (fold % 4 == 2) and quality[i].held_out == (fold % 3 == 1)
        letters = any(c.isalpha() for c in text or "")
        assert languages[i].lang_pred == ("en" if letters else "und") and 0 <= languages[i].score <= 1
        assert 0 <= quality[i].score <= 1 and quality[i].predicted == int(quality[i].score >= 0.5)


def test_mix_takes_whole_copies(spark, tables, texts):
    for i, r in by_id(jobs.mixed_documents(spark, tables)).items():
        size = len(WORDS(texts[i] or ""))
        of_source = [len(WORDS(t or "")) for k, t in enumerate(texts) if k % 3 == i % 3]
        assert (r["size"], r.source_size) == (size, sum(of_source)) and r.target <= 3 * r.source_size
        assert 0 <= r.taken <= 3 * size and (size == 0 or r.taken % size == 0)


def test_nearest_embeddings_leave_out_broken_vectors(spark, scratch):
    rnd = random.Random(4)
    vectors = {i: [rnd.uniform(-1, 1) for _ in range(6)] for i in range(350)}
    vectors |= {7: None, 100: [0.5, None, 0.0, 0.0, 0.0, 0.0], 8: [math.nan] * 6, 9: [math.inf] + [0.0] * 5, 300: vectors[1]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    table.write.parquet(f"{scratch}/embeddings.parquet")
    stored = {r.vec_id: r.embedding for r in table.collect()}
    whole = {
        i: [math.floor(1024 * x) for x in v]
        for i, v in stored.items()
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    expected = []
    for q in (i for i in whole if i % 100 == 0):
        scores = [(-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q]
        expected += [(q, rank, i, -negative) for rank, (negative, i) in enumerate(sorted(scores)[:10], 1)]
    got = jobs.nearest_embeddings(spark, scratch).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, got)) == sorted(expected)
