import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarworks.llm.batches import iter_groups, iter_slices
from hangarworks.llm.words import TokenizedTexts
from tests.llm.corpora import split_words

TEXTS = st.lists(
    st.none() | st.text("abAB é \t\n\x0b\x0c\r\x00\x1f", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    tokenized = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    actual = [
        tokenized.data[start:end].tobytes().decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert actual == expected
    assert tokenized.counts.tolist() == [len(split_words(text)) for text in texts]
    for word_ids in (tokenized.codes(), tokenized.hashes):
        assert (
            len(set(zip(word_ids, expected)))
            == len(set(word_ids))
            == len(set(expected))
        )


def test_ngrams_do_not_cross_text_boundaries():
    ngram_hashes = (
        TokenizedTexts(pa.array(["a b c", "b c", "d a b c"])).gram_hashes(3).tolist()
    )
    assert (
        ngram_hashes[0] == ngram_hashes[6]
        and ngram_hashes[1] == ngram_hashes[3] == ngram_hashes[7]
    )
    assert len(set(ngram_hashes)) == 4


def test_iter_slices_respects_size_limit_without_splitting_texts():
    texts = pa.array(["aa", None, "bb", "c" * 9, "d"])
    assert list(iter_slices(texts, 4)) == [slice(0, 3), slice(3, 4), slice(4, 5)]


def test_iter_groups_merges_groups_spanning_batches():
    batches = [
        pa.record_batch({"key": pa.array(keys, pa.int64())})
        for keys in ([1, 2], [], [2], [2, 3])
    ]
    assert [group["key"].to_pylist() for group in iter_groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]
