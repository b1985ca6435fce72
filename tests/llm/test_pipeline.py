"""The corpus pipeline end to end on a small folder of documents made up here."""

import random

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    rnd = random.Random(4)

    def prose(n):
        return " ".join("".join(rnd.choices("aeioulmnrst", k=rnd.randrange(3, 9))) for _ in range(n)) + "."

    passage, copied = prose(70), prose(200)
    texts = [copied, copied, "too short", None, "$$$ ### " * 100, prose(80) + " " + passage, passage + " " + prose(90)]
    texts += [prose(120) for _ in range(20)]
    rows = [(i, t, "en", f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    docs, kept = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality_rules"]) == set(range(len(texts))) - {2, 3, 4}
    assert set(kept["near_duplicates"]) == set(range(len(texts))) - {1, 2, 3, 4}
    assert passage not in kept["repeated_passages"][5] and kept["repeated_passages"][10] == texts[10]
    encoded = corpus_pipeline.run(spark, scratch)
    assert encoded.where("n_tokens > 0").count() == encoded.count() > 10
    assert all(r.decoded == kept["repeated_passages"][r.doc_id] for r in encoded.collect())


def test_one_row_stays_of_repeated_rows_and_null_ids(spark, scratch):
    rnd = random.Random(8)
    texts = [" ".join("".join(rnd.choices("aeioulmnrst", k=rnd.randrange(3, 9))) for _ in range(120)) for _ in range(5)]
    twice, without_id, mixed, lone, lone_without_id = texts
    ids = [(7, twice), (7, twice), (None, without_id), (None, without_id), (None, mixed), (9, mixed), (8, mixed), (8, mixed)]
    rows = [(i, t, "en", "s", len(t)) for i, t in [*ids, (3, lone), (None, lone_without_id)]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4)
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    kept = [(7, twice), (None, without_id), (8, mixed), (3, lone), (None, lone_without_id)]
    assert sorted((r.text, r.doc_id) for r in docs.collect()) == sorted((t, i) for i, t in kept)


def test_report_follows_each_source_through_the_steps(spark, scratch):
    rnd = random.Random(6)
    texts = [" ".join("".join(rnd.choices("aeioulmnrst", k=rnd.randrange(3, 9))) for _ in range(100)) for _ in range(6)]
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in enumerate([*texts, texts[0], "too short"])]
    rows.append((9, None, None, None, None))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    found = {(r.name, r.source): (r.documents, r.copies, r.words) for r in corpus_pipeline.report(spark, scratch).collect()}
    assert found["documents", None] == (1, 1, 0)
    assert found["documents", "a"] == (4, 4, 400) and found["documents", "b"] == (4, 4, 302)
    assert found["quality_rules", "a"] == (4, 4, 400) and found["quality_rules", "b"] == (3, 3, 300)
    assert found["near_duplicates", "a"] == found["repeated_passages", "a"] == (3, 3, 300)
    assert ("quality_rules", None) not in found
    mixed = {source: counts for (name, source), counts in found.items() if name == "source_mix"}
    assert all(copies * 100 == words and documents <= 3 for documents, copies, words in mixed.values())
    assert mixed["a"][1] > mixed["b"][1]  # the first source weighs more
    assert mixed == {source: counts for (name, source), counts in found.items() if name == "encode"}
