"""From raw documents to token files: the corpus stages in order.

Every stage takes (spark, documents, folder with the tables) and returns a
DataFrame, which is written to the shared folder before the next stage reads it.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatewise.functions.columns import unused_name
from gatewise.llm import contamination, language, mixing, simhash, token_files
from gatewise.session import new_folder, stored
from gatewise.sources.tables import read_table

# A text is rejected when its language is less likely than not.
LEAST_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep documents whose language can be told; null texts, those without letters and unclear ones go."""
    name = unused_name(docs, "language")
    found = docs.withColumn(name, language.language_of(docs, language.learn_languages(docs)))
    clear = (F.col(name)["lang"] != language.UNDETERMINED) & (F.col(name)["score"] >= LEAST_LANGUAGE_SCORE)
    return found.filter(clear).drop(name)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the first document of each near-duplicate group.

    Repeated rows are copies of each other. Null, empty and blank texts have no
    shingles and form one group.
    """
    return simhash.keep_one_per_group(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Drop documents that repeat too much of the benchmark.

    Null and empty texts repeat nothing and stay, repeated rows share their
    fate, and an empty table stays empty.
    """
    name = unused_name(docs, "matches")
    found = contamination.with_benchmark_matches(docs, read_table(spark, base, "benchmark"), name)
    hit = contamination.covered_words(F.col(name)["matches"])
    return found.filter(~contamination.is_contaminated(F.col(name)["n_words"], hit)).drop(name)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Repeat, leave out and order documents as the training mix reads them.

    Documents without words are read once, and repeated rows take a place each.
    """
    return mixing.training_order(docs)


def _row_order(docs: DataFrame) -> Column:
    """The order in which rows were written to files, which reading doesn't keep; for other tables, their present order."""
    name = F.col("_metadata.file_name")
    order = F.struct(F.length(name), name, F.col("_metadata.row_index"))
    try:
        docs.select(order).schema
    except AnalysisException:
        return F.monotonically_increasing_id()
    return order


def write_token_ids(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Write token files of the mix, in its order, and return their index.

    Null and empty texts hold only the end id. No documents give an empty index.
    """
    path = new_folder(spark, "token-ids")
    token_files.write_token_files(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                                  order=_row_order(docs))
    return token_files.read_token_index(spark, path)


STAGES = [
    ("language ID", identify_language),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_sources),
    ("token-ID output", write_token_ids),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``base``."""
    docs = read_table(spark, base, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base), name.replace(" ", "-").lower())
    return docs
