"""Ready-made jobs over a folder of Parquet tables: ``documents``, ``embeddings``, ``labels``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.llm.bpe import Vocabulary, encode_documents
from closingbell.llm.chat_format import format_conversations, read_loss_text, read_turns
from closingbell.llm.language_id import identify_languages, learn_profiles
from closingbell.llm.license_scan import scan_licenses
from closingbell.llm.packing import pack_documents
from closingbell.llm.phrases import best_phrases, mine_phrases
from closingbell.llm.quality_model import learn_quality, score_quality
from closingbell.llm.quality_rules import judge_quality
from closingbell.llm.repeated_passages import cut_repeated_passages
from closingbell.llm.simhash import near_duplicates
from closingbell.llm.source_mix import mix_sources
from closingbell.llm.target_resampling import resample_to_target
from closingbell.llm.vector_search import top_inner_products
from closingbell.tables import read_table

VOCABULARY_FILE = "byte_bpe_50k.json"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"
SPACE = r"[\x20\x09-\x0D]+"


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hex, and its group of near-duplicates."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to.

    ``tokenizer_dir`` holds the vocabulary file; by default the environment
    variable TOKENIZER_DIR names it.
    """
    vocabulary = Vocabulary.from_json(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))
    encoded = encode_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return encoded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word count, the words cut as repeated passages, and a digest of the rest."""
    cut = cut_repeated_passages(read_table(spark, tables_dir, "documents"), ["doc_id"])
    words = F.trim(F.regexp_replace("text", SPACE, " "))
    return cut.select("doc_id", "n_words", "n_removed", _sha256(words).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, beside its source's target."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc.doc_id", "size", "source_size", "target", taken, "copies")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures of every document, and whether the rules keep it."""
    judged = judge_quality(read_table(spark, tables_dir, "documents"))
    return judged.withColumnRenamed("id", "doc_id").drop("doc", "text")


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of whole messages and describe the result as it reads back.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; each
    row is a log entry that opens a finished message.
    """
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("open").alias("kind"), "role", "text")
    formatted = format_conversations(events).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("segments")).alias("loss")
    )
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn, F.lit("\n"))), "")
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(lines).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        _sha256(F.col("loss")).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def _fold(parts: int) -> Column:
    """Which of ``parts`` folds a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text; a quarter of them is held out of learning."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    found = identify_languages(docs, learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score of every document, learned from labels; a third of these is held out."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(_fold(3) == 1, F.lit(False))
    model = learn_quality(docs, read_table(spark, tables_dir, "labels").where(~held_out))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", predicted)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, by integer inner product."""
    component = "floor(1024 * cast(x as double))"
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    rows = read_table(spark, tables_dir, "embeddings").where(finite)
    vectors = rows.select("vec_id", F.expr(f"transform(embedding, x -> {component})").alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document announces."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of all documents whose words are most like those of the benchmark texts, beside all others."""
    docs, target = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    drawn = resample_to_target(docs, target, percent=10, longest=1, buckets=10_000, least_words=20)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank", "n_words")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of every language."""
    found = mine_phrases(read_table(spark, tables_dir, "documents"), least=100, longest=5, covered_percent=100)
    return best_phrases(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document lies in training sequences of 4096 tokens, with checksums of its token ids."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    packed = pack_documents(read_table(spark, tables_dir, "documents"), path, capacity=4096, end_id=1)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
