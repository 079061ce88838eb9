"""Tests for the predefined queries against the sample tables."""

import hashlib
import html
import re

import duckdb
import pytest
import tiktoken

from hangarworks.llm import queries, statements
from hangarworks.llm.bpe import PRE_TOKEN_PATTERN, read_ranks
from tests.llm.corpora import to_multiset


@pytest.fixture(scope="module")
def tables(medium_data):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "pages", "embeddings"):
            connection.read_parquet(f"{medium_data}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture
def ask(spark, medium_data, tables):
    """Return a helper that registers a query's output as `result` and runs DuckDB SQL on it."""

    def run(query, statement):
        tables.register("result", query(spark, medium_data).toArrow())
        return tables.sql(statement).fetchall()

    return run


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_top_matches, statements.EXACT_TOP_MATCHES_SQL),
        (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (queries.archive_round_trip, statements.ARCHIVE_ROUND_TRIP_SQL),
        (queries.duplicate_classes, statements.DUPLICATE_CLASSES_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, medium_data, tables, query, statement):
    result = query(spark, medium_data)
    expected = tables.sql(statement)
    assert result.columns == expected.columns
    assert to_multiset(result.collect()) == to_multiset(expected.fetchall())


@pytest.mark.parametrize(
    "query",
    [queries.source_mix, queries.balanced_shards, queries.repeated_passages],
    ids=lambda query: query.__name__,
)
def test_recomputation_after_shuffle_output_loss_is_deterministic(
    spark, small_data, query
):
    result = query(spark, small_data)
    before = to_multiset(result.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(result.collect()) == before


def test_token_digests_match_tiktoken(ask):
    ranks = read_ranks(queries.RANK_FILE)
    reference_encoding = tiktoken.Encoding(
        "test",
        pat_str=PRE_TOKEN_PATTERN.pattern,
        mergeable_ranks=ranks,
        special_tokens={},
    )
    statement = """SELECT text, n_tokens, ids_sha256, decoded_sha256 = sha256(text)
        FROM documents LEFT JOIN result USING (doc_id)"""
    for text, *actual in ask(queries.token_digests, statement):
        token_ids = reference_encoding.encode_ordinary(text)
        assert actual == [
            len(token_ids),
            hashlib.sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            True,
        ]


def test_source_mix_meets_targets_derived_from_cyclic_weights(ask):
    statement = """SELECT any_value(target), sum(taken), sum(size), max(taken - 3 * size)
        FROM result GROUP BY source ORDER BY source"""
    targets, sampled_sizes, sizes, excess = zip(*ask(queries.source_mix, statement))
    weights = [1 + index % 3 for index in range(len(targets))]
    assert targets == pytest.approx(
        [sum(sizes) * weight / sum(weights) for weight in weights]
    )
    assert sampled_sizes == pytest.approx(targets, abs=0.5) and max(excess) <= 0


def test_all_24_shard_sizes_are_within_largest_group_size_of_mean(ask):
    statement = """SELECT sum(size), (SELECT max(n) FROM
        (SELECT sum(strlen(text) + 8) AS n FROM documents GROUP BY text))
        FROM result GROUP BY shard"""
    sizes, largest_group = zip(*ask(queries.balanced_shards, statement))
    assert sizes == pytest.approx([sum(sizes) / 24] * 24, abs=largest_group[0])


def test_page_texts_extracts_article_content(ask):
    statement = "SELECT html, text, n_chars FROM pages LEFT JOIN result USING (page_id)"
    for page, text, n_chars in ask(queries.page_texts, statement):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        blocks = re.split(
            "</?(?:p|h1)>", article.replace("<b>", "").replace("<br>", " ")
        )
        expected = "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        assert (text, n_chars) == (expected, len(expected))


def test_quality_predictions_agree_with_held_out_labels(ask):
    statement = """SELECT avg((predicted = quality)::INT) FROM result JOIN labels USING (doc_id)
        WHERE held_out GROUP BY quality ORDER BY quality"""
    [true_negative_rate], [true_positive_rate] = ask(queries.quality_scores, statement)
    assert true_negative_rate >= 0.7 and true_positive_rate >= 0.97


def test_approximate_neighbours_recall_is_at_least_90_percent(ask):
    statement = """WITH exact AS (
            SELECT q.vec_id AS query_id, c.vec_id FROM embeddings q, embeddings c
            WHERE q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
            QUALIFY row_number() OVER (PARTITION BY q.vec_id ORDER BY
                list_inner_product(q.embedding::DOUBLE[], c.embedding::DOUBLE[]) DESC) <= 20)
        SELECT count(score) / count(*) FROM exact LEFT JOIN result USING (query_id, vec_id)"""
    assert ask(queries.approximate_neighbours, statement)[0][0] >= 0.9
