"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory of the corpus tables. All
stages except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarworks.llm.bpe import BytePairCodec, read_ranks
from hangarworks.llm.mixing import mix_sources
from hangarworks.llm.near_duplicates import drop_near_duplicates
from hangarworks.llm.queries import (
    QUALITY_THRESHOLD,
    RANK_FILE,
    cycling_weights,
    quality_model,
)
from hangarworks.llm.substrings import remove_repeated_passages
from hangarworks.llm.tables import read_table, materialize, unique_column_name


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string. If there are no training labels, all documents are kept.
    """
    return docs.filter(quality_model(spark, sf_dir).score("text") >= QUALITY_THRESHOLD)


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each cluster of near-duplicates.

    Documents with no words are never treated as near-duplicates and are kept.
    """
    return drop_near_duplicates(docs, threshold=0.75, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 13-word spans that also occur in a lower-id document, and drop documents left empty.

    Documents that had no words to begin with, including null text, pass through unchanged.
    """
    report_col = unique_column_name(docs, "removal")
    cleaned = remove_repeated_passages(docs, min_words=13, report_column=report_col)
    keep_condition = (
        f"{report_col}.n_removed < {report_col}.n_words OR {report_col}.n_words = 0"
    )
    return _with_char_count(cleaned.filter(keep_condition).drop(report_col))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to the weights 1, 2, 3, 1, ... while preserving the total word count.

    A document appears once per epoch that samples it (up to three), with only the sampled words.
    A null source is treated as a separate source. Documents with no words are never sampled.
    """
    return _with_char_count(mix_sources(docs, cycling_weights).documents())


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `token_ids`, token count, and whether the tokens decode back to its text.

    Null text produces no tokens.
    """
    tokens = BytePairCodec(read_ranks(RANK_FILE)).round_trip("text")
    return docs.select("doc_id", "source", "text", tokens.alias("tokens")).selectExpr(
        "doc_id",
        "source",
        "tokens.ids AS token_ids",
        "bigint(size(tokens.ids)) AS n_tokens",
        "tokens.decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`, materializing intermediate results as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
