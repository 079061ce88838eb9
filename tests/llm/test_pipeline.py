import pytest

import corpus_pipeline
from hangarworks.llm.tables import materialize
from tests.llm.corpora import (
    to_multiset,
    brute_force_duplicate_clusters,
    brute_force_span_dedup,
    split_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def collect_stage_outputs(spark, docs, data_dir):
    """Return the input rows followed by the output rows of each pipeline stage."""
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    assert all(output.dtypes == docs.dtypes for output in outputs[:-1])
    return [output.collect() for output in outputs]


def n_words(rows):
    return sum(len(split_words(row.text)) for row in rows)


def test_each_stage_transforms_previous_stage_output(spark, small_data):
    sample_df = spark.read.parquet(f"{small_data}/documents.parquet")
    high_quality_rows = (
        corpus_pipeline.keep_good_documents(spark, sample_df, small_data)
        .orderBy("doc_id")
        .collect()
    )
    long_text = " ".join(
        reversed(split_words(" ".join(row.text for row in high_quality_rows)))
    )
    edge_case_rows = [
        (9001, None, None, None, None),
        (9002, "", "en", "", 0),
        (9003, long_text, None, None, None),
    ]
    edge_case_rows += [
        (None, high_quality_rows[1].text, "en", "src0", 1),
        high_quality_rows[0],
    ]
    conflicting_columns = [
        f"1 AS {name}" for name in "id key _key score kept removal tokens size".split()
    ]
    docs = sample_df.union(spark.createDataFrame(edge_case_rows, SCHEMA)).selectExpr(
        "*", *conflicting_columns
    )

    input_rows, filtered, deduplicated, span_deduplicated, mixed, tokenized = (
        collect_stage_outputs(spark, docs, small_data)
    )
    assert to_multiset(filtered) < to_multiset(input_rows) and 0.75 * len(
        input_rows
    ) < len(filtered) < 0.97 * len(input_rows)
    representative_ids = {
        doc_id
        for doc_id, _, _, is_kept in brute_force_duplicate_clusters(
            [row[:2] for row in filtered]
        )
        if is_kept
    }
    assert to_multiset(deduplicated) == to_multiset(
        {row for row in filtered if row.doc_id in representative_ids}
    )
    expected_span_dedup = brute_force_span_dedup([row[:2] for row in deduplicated])
    assert to_multiset(
        (row.doc_id, tuple(split_words(row.text))) for row in span_deduplicated
    ) == to_multiset(
        (doc_id, remaining_words)
        for doc_id, n_before, remaining_words in expected_span_dedup
        if remaining_words or not n_before
    )
    assert len(deduplicated) < len(filtered) and n_words(span_deduplicated) < n_words(
        deduplicated
    )
    assert n_words(mixed) == pytest.approx(
        n_words(span_deduplicated), abs=11
    ) and to_multiset(mixed) != to_multiset(span_deduplicated)
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert to_multiset(row[:1] for row in tokenized) == to_multiset(
        row[:1] for row in mixed
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
