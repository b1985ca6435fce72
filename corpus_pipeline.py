"""From raw documents to token ids: filter, de-duplicate, mix and encode a corpus.

``STAGES`` names the steps in order. Each takes the session, the documents its
predecessor kept and the folder of tables, and returns a DataFrame; all but the
last return the columns of ``documents``, the first also ``row_id``, which tells
rows apart whose ids repeat or are null. ``run`` writes every result as
Parquet to the shared checkpoint folder and reads it again, so each step starts
from stored rows and a lost executor never repeats an earlier step. ``report``
counts what each source keeps on the way.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from closingbell.llm.bpe import Vocabulary, encode_documents
from closingbell.llm.jobs import VOCABULARY_FILE
from closingbell.llm.quality_rules import judge_quality
from closingbell.llm.repeated_passages import cut_repeated_passages
from closingbell.llm.rows import word_count
from closingbell.llm.simhash import near_duplicates
from closingbell.llm.source_mix import mix_sources
from closingbell.tables import read_table, shared_work_dir

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop every document that the quality rules reject, and number the others."""
    # A filter on the verdict stops above the one-row generator, so texts are measured once.
    judged = judge_quality(docs).select("doc", F.inline(F.array(F.struct("kept"))))
    kept = judged.where("kept").select(*[f"doc.{name}" for name in COLUMNS])
    return kept.withColumn("row_id", F.monotonically_increasing_id())


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: the one with the smallest id.

    Rows without an id come last, and ``row_id`` decides between equal ids.
    """
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")
    groups = near_duplicates(docs.select(rank.alias("rank"), "text"), id_col="rank")
    dropped = groups.where("rank.row_id != component_id.row_id").select("rank.row_id")
    return docs.join(dropped, "row_id", "left_anti").select(*COLUMNS)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that occur elsewhere; a document that consists of them goes."""
    cut = cut_repeated_passages(docs, ["doc_id", "lang", "source"])
    kept = cut.where("n_removed < n_words").withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Bring the sources to their target weights: a document comes back once per copy the mix takes."""
    mixed = mix_sources(docs).where("copies > 0")
    copies = mixed.select("doc", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    return copies.select(*[f"doc.{name}" for name in COLUMNS])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of the texts, and the text that these ids decode to.

    The environment variable TOKENIZER_DIR names the folder of the vocabulary.
    """
    vocabulary = Vocabulary.from_json(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    named = docs.select(F.struct("doc_id", "source").alias("row"), "text")
    return encode_documents(named, vocabulary, id_col="row").select(
        "row.doc_id", "row.source", "token_ids", F.expr("octet_length(token_ids) div 4").alias("n_tokens"), "decoded"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix),
    ("encode", encode),
]


def _steps(spark: SparkSession, tables_dir: str) -> Iterator[tuple[str, DataFrame]]:
    """The given documents, then every stage's stored result, by name."""
    folder = shared_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    yield "documents", docs
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        yield name, docs


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages on the folder's ``documents`` and return the last one's rows."""
    *_, (_, encoded) = _steps(spark, tables_dir)
    return encoded


def report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every source keeps after each step, for reviewing a training mix.

    One row per step and source, the given documents as step 0: ``documents``
    with different ids (all without an id count as one), ``copies`` (rows, so
    repeats count), ``words``, and ``words_share``, the source's part of the
    step's words. The last step counts the words of the decoded token ids. A
    source that a step leaves empty has no row there.
    """
    counts = []
    for number, (name, docs) in enumerate(_steps(spark, tables_dir)):
        text = "decoded" if "decoded" in docs.columns else "text"
        step = docs.select(F.lit(number).alias("step"), F.lit(name).alias("name"), "source", "doc_id", word_count(F.col(text)).alias("words"))
        counts.append(step.groupBy("step", "name", "source", "doc_id").agg(F.count("*").alias("copies"), F.sum("words").alias("words")))
    sums = reduce(DataFrame.unionByName, counts).groupBy("step", "name", "source").agg(
        F.count("*").alias("documents"), F.sum("copies").alias("copies"), F.sum("words").alias("words")
    )
    share = F.try_divide("words", F.sum("words").over(Window.partitionBy("step")))  # one row per source
    return sums.withColumn("words_share", share).orderBy("step", "source")
