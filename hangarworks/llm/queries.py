"""Queries that run each corpus operator with production settings, given (spark, table folder).

The folder contains the Parquet tables `documents`, `labels`, `pages` and `embeddings`. Large
outputs are reduced to counts and digests, so that two runs can be compared row by row.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hangarworks.llm.bpe import BytePairCodec, read_ranks
from hangarworks.llm.exact_search import top_inner_products
from hangarworks.llm.html_text import main_text
from hangarworks.llm.mixing import mix_sources
from hangarworks.llm.near_duplicates import near_duplicate_classes
from hangarworks.llm.quality import QualityModel, fit_quality_model
from hangarworks.llm.sharding import assign_shards
from hangarworks.llm.substrings import remove_repeated_passages
from hangarworks.llm.tables import read_table
from hangarworks.llm.vantage_search import nearest_neighbours
from hangarworks.llm.warc import read_archive, write_archive
from hangarworks.sources.files import create_scratch_folder

RANK_FILE = "byte_bpe_50k.tiktoken"
QUALITY_THRESHOLD = 0.7


def exact_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 5 inner products for every 50th vector, quantised in steps of 1/256."""

    def quantise(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < float("inf"), F.floor(value * 256))

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantise))
    return top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), 5)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    tokens = BytePairCodec(read_ranks(RANK_FILE)).round_trip("text")
    encoded = read_table(spark, folder, "documents").select(
        "doc_id", tokens.alias("tokens")
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(tokens.ids)) AS n_tokens",
        "sha2(array_join(CAST(tokens.ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(tokens.decoded, 256) AS decoded_sha256",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document word usage for a corpus-sized source mix of up to 3 epochs."""
    usage = mix_sources(read_table(spark, folder, "documents"), cycling_weights).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 24 shards balanced by byte size, keeping identical texts together."""
    documents = read_table(spark, folder, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "coalesce(text, '') AS text",
    )
    sharded = assign_shards(
        documents, 24, size=F.col("size"), group=F.col("text"), order=F.col("doc_id")
    )
    return sharded.drop("text").withColumn("grown_shard", F.lit(None).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page, with its length in code points."""
    pages = read_table(spark, folder, "pages")
    texts = pages.select("page_id", "url", main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    score = quality_model(spark, folder).score("text")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word windows that already occurred earlier, and summarise each document.

    Returns the total and removed word counts and a digest of the remaining text.
    """
    cleaned = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=13
    )
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "removal.n_words", "removal.n_removed", digest)


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a scratch archive, read it back and return the record metadata."""
    archive_path = create_scratch_folder(spark)
    write_archive(read_table(spark, folder, "pages"), archive_path)
    records = read_archive(spark, archive_path)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 inner products found by vantage-point trees for every 20th vector."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 20)


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate class, at Jaccard threshold 0.75 on 5-word shingles."""
    return near_duplicate_classes(
        read_table(spark, folder, "documents"), threshold=0.75, shingle_words=5
    )


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Fit a model with documents labelled good as positives, holding out a quarter of all ids."""
    is_training = ~_is_held_out()
    documents = spark.read.parquet(f"{folder}/documents.parquet").filter(is_training)
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(is_training)
    return fit_quality_model(documents, labels.filter("quality = 1"))


def cycling_weights(sources: list[str | None]) -> list[int]:
    """Return one weight per source, cycling through 1, 2, 3."""
    return [1 + index % 3 for index in range(len(sources))]


def _is_held_out() -> Column:
    return F.expr("crc32(CAST(doc_id AS string)) % 4 <=> 2")
