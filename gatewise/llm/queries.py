"""Corpus jobs over the stored tables: functions of (spark, folder with the tables)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise.llm import (alignment, contamination, language, licenses, mixing, passages, quality, simhash, token_counts,
                          token_files, vectors, whitening)
from gatewise.llm import quality_rules as rules
from gatewise.session import new_folder, stored
from gatewise.sources.tables import read_table


# Documents at least this likely to be good are predicted to be.
LEAST_QUALITY = 0.3


def _held_out(id_col: str = "doc_id") -> Column:
    """A fifth of the documents, chosen by the CRC-32 of the id as text, teaches no model."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License notices in each document."""
    docs = read_table(spark, base, "documents")
    return docs.select("doc_id", licenses.license_notices(docs).alias("notices")) \
        .select("doc_id", F.size("notices").cast("long").alias("n_licenses"),
                F.transform("notices", lambda n: n["license"]).alias("licenses"), "notices")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Words and unigram tokens of each document."""
    docs = read_table(spark, base, "documents")
    model = token_counts.UnigramModel.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return docs.select("doc_id", token_counts.token_counts(docs, model).alias("n")).select("doc_id", "n.*")


def mix_sources(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document the training mix takes, with its source's size and target."""
    return mixing.curriculum_mix(read_table(spark, base, "documents"))


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Position, length and checksum of each document's token ids, read back from the token files."""
    path = new_folder(spark, "token-ids")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(read_table(spark, base, "documents"), path, tokenizer)
    return token_files.read_token_index(spark, path)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that lie in passages found more than once, and a digest of what stays."""
    return passages.remove_repeats(read_table(spark, base, "documents")) \
        .select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def embedding_groups(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate group of each embedding."""
    return vectors.near_duplicate_vectors(read_table(spark, base, "embeddings"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(read_table(spark, base, "documents"), shingle_words=3, max_distance=3) \
        .withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of each document, learned from the labels of documents that aren't held out."""
    docs = read_table(spark, base, "documents")
    words = quality.learn_word_vectors(docs)
    pooled = stored(docs.select("doc_id", _held_out().alias("held_out"), quality.text_vectors(docs, words).alias("vector")),
                    "text-vectors")
    labels = read_table(spark, base, "labels").select("doc_id", "quality")
    model = quality.learn_quality(pooled.filter("not held_out").join(labels, "doc_id"))
    return pooled.select("doc_id", "held_out", quality.quality_score(pooled, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of each document, learned from the documents that aren't held out."""
    docs = read_table(spark, base, "documents")
    model = language.learn_languages(docs.filter(~_held_out()))
    return docs.select("doc_id", _held_out().alias("held_out"), language.language_of(docs, model).alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Words of each document that repeat benchmark passages, the items they come from, and the verdict."""
    docs = read_table(spark, base, "documents")
    found = contamination.with_benchmark_matches(docs, read_table(spark, base, "benchmark"), "found")
    rows = found.select("doc_id", "found.n_words", contamination.covered_words(F.col("found.matches")).alias("n_hit"),
                        F.array_sort("found.items").alias("items"))
    return rows.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                       contamination.is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"))


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common the matches are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    linked = alignment.link_tokens(read_table(spark, base, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                                   os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    scored = alignment.score_links(stored(linked.withColumn("groups_sha256", digest).drop("groups"), "linked-tokens"))
    return scored.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                         "groups_sha256")


def whitened_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The eight leading whitened coordinates of each embedding, one row per coordinate."""
    whitened = whitening.whiten(read_table(spark, base, "embeddings"), components=8)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return whitened.select("id", "n", "deviation", "identity_error", each) \
        .select(F.col("id").alias("vec_id"), (F.col("at") + 1).alias("component"), "n", "deviation",
                "part.whitened", "part.explained", "identity_error")


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Quality counts of each document, and whether it is kept: long enough, not repetitive, and likelier good than bad."""
    rated = rules.quality_by_rules(read_table(spark, base, "documents"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rated.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
