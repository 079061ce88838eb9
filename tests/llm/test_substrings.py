import random

import numpy as np
import pyarrow as pa
import pytest

from hangarworks.llm.reference_block import ReferenceBlock
from hangarworks.llm.substrings import remove_repeated_passages
from hangarworks.llm.words import TokenizedTexts
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    to_multiset,
    replace_random_words,
    brute_force_span_dedup,
    make_random_text,
    split_words,
)


def assert_matches_brute_force(spark, rows, **options):
    result = remove_repeated_passages(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), **options
    ).collect()
    actual = [
        (row.doc_id, row.removal.n_words, tuple(split_words(row.text)))
        for row in result
    ]
    assert to_multiset(actual) == to_multiset(
        brute_force_span_dedup(rows, options.get("min_words", 13))
    )
    for row in result:
        n_span_words = sum(end - start for start, end in row.removal.spans)
        assert (
            row.removal.n_removed
            == n_span_words
            == row.removal.n_words - len(split_words(row.text))
        )


@pytest.mark.parametrize("seed", range(30))
def test_factors_cover_exactly_the_repeated_windows(seed):
    rng = random.Random(seed)
    rows = [
        (
            rng.randrange(8),
            make_random_text(seed * 100 + n, rng.randint(1, 40), 2 + seed % 2),
        )
        for n in range(12)
    ]
    ids, texts = zip(*rows)
    covered = {
        (row, position)
        for row, start, length in zip(
            *ReferenceBlock(
                TokenizedTexts(pa.array(texts)), np.array(ids)
            ).long_factors(5)
        )
        for position in range(start, start + length)
    }
    remaining_words = [
        tuple(
            word
            for position, word in enumerate(split_words(text))
            if (row, position) not in covered
        )
        for row, text in enumerate(texts)
    ]
    assert remaining_words == [
        expected_words for _, _, expected_words in brute_force_span_dedup(rows, 5)
    ]


def test_detects_window_spanning_two_short_factors():
    block = ReferenceBlock(
        TokenizedTexts(pa.array(["a b c x", "y b c d e", "a b c d e"])),
        np.array([1, 2, 3]),
    )
    assert [values.tolist() for values in block.long_factors(4)] == [[2], [1], [4]]


@pytest.mark.parametrize("crowd_size", [2, 1000])
def test_handles_shared_passages_duplicates_and_periodic_text(
    spark, small_batches, crowd_size
):
    passage = make_random_text("passage", 60)
    base_text = make_random_text("base", 120)
    rows = [
        *(
            (n, f"{make_random_text(n, 20)} {passage} {make_random_text(-n, n % 3)}")
            for n in range(10, 30)
        ),
        *((n, replace_random_words(base_text, n, n % 4)) for n in range(30, 45)),
        *(
            (
                n,
                " ".join(
                    [
                        make_random_text(n, 9),
                        *split_words(passage)[5 : n - 28],
                        make_random_text(-n, 9),
                    ]
                ),
            )
            for n in (45, 46)
        ),
        *((n, "la " * (n - 40) + "di " * 20) for n in range(47, 60)),
        *((n, "tick tock tack " * 30 + make_random_text(n, 5)) for n in range(60, 70)),
        (5, "\n\t".join(split_words(passage)[20:45])),
    ]
    assert_matches_brute_force(spark, rows, crowd_size=crowd_size)


def test_handles_small_vocabulary(spark):
    rows = [(n, make_random_text(n, 150, vocabulary=3)) for n in range(200)]
    assert_matches_brute_force(spark, rows, min_words=10, crowd_size=60)


def test_handles_edge_case_rows(spark):
    text = make_random_text(1, 30)
    other_text = make_random_text(2, 30)
    long_text = make_random_text(3, 400_000)
    rows = [
        (-5, text),
        (0, None),
        (1, ""),
        (2, " \n"),
        (None, text),
        (None, other_text),
        (3, other_text),
        (3, other_text),
    ]
    rows += [
        (4, text),
        (4, text),
        (4, make_random_text(4, 30)),
        (5, long_text),
        (6, f"start {long_text[-400:]}"),
    ]
    assert_matches_brute_force(spark, rows)
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None), (2, "short")])


def test_preserves_whitespace_nulls_and_other_columns(spark):
    rows = [
        (1, "a b c"),
        (2, " x\n\ny a  b\tc z\n"),
        (3, "a b c\nend  here a b c\n"),
        (4, " a b c "),
        (5, None),
    ]
    documents = spark.createDataFrame(rows, DOCUMENT_SCHEMA).selectExpr(
        "*", "7 AS id", "8 AS _key", "9 AS marks"
    )
    result = remove_repeated_passages(documents, min_words=3).orderBy("doc_id")
    assert result.columns == [*documents.columns, "removal"]
    rows = result.collect()
    assert [row.text for row in rows] == ["a b c", " x\n\ny z\n", "end  here", "", None]
    assert rows[2].removal.spans == [(0, 3), (5, 8)]
    assert {row[2:5] for row in rows} == {(7, 8, 9)}
