"""Deduplicate passages across documents using relative Lempel-Ziv parsing.

The reference is the corpus itself, partitioned into blocks by content. A window's anchor
(minimizer) is the minimum hash of its half-length word n-grams, and consecutive windows with the
same anchor form a passage. Identical windows have identical anchors, so a passage can only have a
long factor (match) in its anchor's block, and only if another document shares that anchor. The job
has three steps:

1. Find the anchors shared between documents. This shuffles 16 bytes per passage and no text.
2. Partition the passages with shared anchors by block, then index and factorize each block.
3. Remove the long factors from the texts.

Hashes are only used for routing; matching compares the words themselves, so the result is exact.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hangarworks.llm.batches import (
    MEBIBYTE,
    binary_array,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    mix64,
    iter_slices,
    text_bytes,
)
from hangarworks.llm.reference_block import ReferenceBlock
from hangarworks.llm.tables import unique_column_name
from hangarworks.llm.words import TokenizedTexts
from hangarworks.operators.lineage import materialize
from hangarworks.session import estimate_task_count

# Amount of text whose anchors (about a million) are compared at a time.
_TEXT_BYTES_PER_BUCKET = 24 * MEBIBYTE

# Maximum number of hot anchors to broadcast. Any other has under a millionth of the passages.
_MAX_HOT_ANCHORS = 1_000_000

# Shuffle record for one anchor occurrence. `mark` is the anchor's fingerprint: its low 32 bits.
_OCCURRENCE_DTYPE = np.dtype(
    [("mark", np.int32), ("n_documents", np.int32), ("id", np.int64)]
)

# A passage row holds either an unparsed passage or, if `text` is null, a known duplicate span.
# `again` lists the relative word offsets of later identical passages in the same document.
_SPAN_SCHEMA = "id long, version int, start int, end int"
_PASSAGE_SCHEMA = f"block long, {_SPAN_SCHEMA}, text binary, again array<int>"
_SPAN_REMOVAL_SCHEMA = (
    "text string, n_words long, n_removed long, spans array<struct<start int, end int>>"
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    min_words: int = 13,
    crowd_size: int = 1000,
    id_column: str = "doc_id",
    text_column: str = "text",
    report_column: str = "removal",
) -> DataFrame:
    """Remove every window of `min_words` words that also occurs in a document with a smaller id.

    Windows are matched against the original input. Every row is returned with its duplicate spans
    removed; whitespace between retained words is preserved. `report_column` is a struct of
    `n_words` before removal, `n_removed`, and the removed `spans` as zero-based, end-exclusive word
    offsets. An anchor in more than `crowd_size` documents is partitioned by full-window hash, which
    reduces skew without changing the result.

    Null texts stay null and have no words, texts shorter than a window are unchanged, and long
    texts are processed in full. Rows with the same id are not deduplicated against each other, and
    rows with a null id are neither modified nor matched against. Empty input gives empty output.
    An existing `report_column` is replaced, and all other columns pass through.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1.")
    join_key = unique_column_name(documents, "key")
    temp_col = unique_column_name(documents, "extra")
    ids = F.col(id_column).cast("long")
    texts = F.col(text_column)
    # `version` distinguishes rows with the same id. Both joins use `keyed_df` to share its shuffle.
    columns = ids.alias("id"), F.hash(texts).alias("version"), texts.alias("text")
    keyed_df = documents.withColumn(join_key, F.coalesce(ids, F.xxhash64(texts)))

    shared_anchors_df = _find_shared_anchors(
        documents.select(*columns).filter("id IS NOT NULL"), min_words
    )
    candidates_df = keyed_df.join(
        shared_anchors_df.select(
            F.col("id").alias(join_key), F.col("marks").alias(temp_col)
        ),
        join_key,
    )
    passages_df = _extract_candidate_passages(
        candidates_df.select(*columns, F.col(temp_col).alias("marks")),
        _collect_hot_anchors(shared_anchors_df, crowd_size),
        min_words,
    )
    spans_df = (
        passages_df.repartition("block")
        .sortWithinPartitions("block", "id")
        .mapInArrow(lambda batches: _parse_blocks(batches, min_words), _SPAN_SCHEMA)
        .repartition("id")
        .groupBy(F.col("id").alias(join_key))
        .agg(F.collect_list(F.struct("version", "start", "end")).alias(temp_col))
    )
    deduplicated_df = keyed_df.join(spans_df, join_key, "left").withColumn(
        temp_col, _remove_spans(texts, F.col(temp_col))
    )
    output_columns = {
        text_column: F.col(temp_col)["text"],
        report_column: F.col(temp_col).dropFields("text"),
    }
    return deduplicated_df.withColumns(output_columns).drop(join_key, temp_col)


def _find_shared_anchors(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Return each id's shared anchor fingerprints (`marks`) and their `n_documents` counts.

    Each anchor's count is reported on one of its documents and is 0 on the others.
    """
    n_tasks = estimate_task_count(texts_df.sparkSession)
    n_bytes = texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 1
    n_buckets = n_tasks * math.ceil(n_bytes / _TEXT_BYTES_PER_BUCKET / n_tasks)

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _bucket_anchor_occurrences(batch, min_words, n_buckets)
            for batch in filter(len, batches)
        )

    per_document_df = (
        texts_df.select("id", "text")
        .mapInArrow(bucket_anchors, "bucket int, sightings binary")
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_filter_shared_anchors, "id long, mark int, n_documents long")
        .repartition("id")
        .groupBy("id")
        .agg(
            F.collect_list("mark").alias("marks"),
            F.collect_list("n_documents").alias("n_documents"),
        )
    )
    shared_anchors_df = materialize(per_document_df)
    # The next step needs this disk space, and Spark only frees shuffle files on garbage collection.
    per_document_df.rdd.cleanShuffleDependencies(blocking=True)
    return shared_anchors_df


def _bucket_anchor_occurrences(
    batch: pa.RecordBatch, min_words: int, n_buckets: int
) -> pa.RecordBatch:
    """Pack the anchor occurrences of a batch of documents into one row per bucket.

    An anchor already shared within the batch is sent to its bucket once, with its count. Its other
    occurrences have count 0 and are bucketed by document id, so a hot anchor causes no skew.
    """
    anchors, rows = [], []
    for chunk in iter_slices(batch["text"]):
        words = TokenizedTexts(batch["text"][chunk])
        _, doc_indices, window_anchors = _anchored_windows(words, min_words)
        passage_starts = run_offsets(window_anchors, doc_indices)[:-1]
        anchors.append(window_anchors[passage_starts])
        rows.append(doc_indices[passage_starts].astype(np.int32) + chunk.start)
    anchors = np.concatenate(anchors)
    rows = np.concatenate(rows)
    order = np.argsort(anchors, kind="stable")
    order = order[run_offsets(anchors[order], rows[order])[:-1]]
    anchors = anchors[order]
    ids = batch["id"].to_numpy()[rows[order]]

    occurrences = np.zeros(len(anchors), _OCCURRENCE_DTYPE)
    runs = run_offsets(anchors)
    occurrences["mark"], occurrences["id"] = anchors.astype(np.int32), ids
    occurrences["n_documents"][runs[:-1]] = np.diff(runs)
    bucket_keys = np.where(occurrences["n_documents"] > 0, anchors, ids.view(np.uint64))
    buckets = (mix64(bucket_keys) % n_buckets).astype(np.int32)
    order = np.lexsort((ids, buckets))
    runs = run_offsets(buckets[order])
    packed = binary_array(
        occurrences[order].view(np.uint8), runs * _OCCURRENCE_DTYPE.itemsize
    )
    return pa.record_batch({"bucket": buckets[order[runs[:-1]]], "sightings": packed})


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    occurrences = text_bytes(bucket["sightings"].combine_chunks())[0].view(
        _OCCURRENCE_DTYPE
    )
    occurrences = occurrences[np.argsort(occurrences["mark"])]
    runs = run_offsets(occurrences["mark"])
    totals = np.add.reduceat(occurrences["n_documents"], runs[:-1], dtype=np.int64)
    is_shared = np.repeat(totals > 1, np.diff(runs)) | (occurrences["n_documents"] == 0)
    n_documents = np.zeros(len(occurrences), np.int64)
    n_documents[runs[:-1]] = totals
    columns = {
        "id": occurrences["id"],
        "mark": occurrences["mark"],
        "n_documents": n_documents,
    }
    return pa.table({name: values[is_shared] for name, values in columns.items()})


def _collect_hot_anchors(shared_anchors_df: DataFrame, crowd_size: int) -> np.ndarray:
    counts_df = shared_anchors_df.filter(
        F.array_max("n_documents") > crowd_size
    ).select(F.inline(F.arrays_zip("marks", "n_documents")))
    hot_df = counts_df.filter(F.col("n_documents") > crowd_size).orderBy(
        F.desc("n_documents")
    )
    return np.array(
        [row.marks for row in hot_df.limit(_MAX_HOT_ANCHORS).collect()], np.int32
    )


def _anchored_windows(
    words: TokenizedTexts, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, document index and anchor of every window."""
    ngram_size = (min_words + 1) // 2
    ngram_hashes = words.gram_hashes(ngram_size)
    min_hashes = ngram_hashes.copy()
    for shift in range(1, min_words - ngram_size + 1):
        np.minimum(min_hashes[:-shift], ngram_hashes[shift:], out=min_hashes[:-shift])
    n_windows = np.maximum(words.counts - min_words + 1, 0)
    starts = concat_ranges(words.first[:-1], n_windows)
    return starts, np.repeat(np.arange(len(n_windows)), n_windows), min_hashes[starts]


def _extract_candidate_passages(
    candidates_df: DataFrame, hot_fingerprints: np.ndarray, min_words: int
) -> DataFrame:
    hot_broadcast = candidates_df.sparkSession.sparkContext.broadcast(hot_fingerprints)

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices(batch["text"]):
                documents = batch[chunk].filter(batch["id"][chunk].is_valid())
                unresolved, spans = _resolve_exact_duplicates(
                    _extract_batch_passages(documents, hot_broadcast.value, min_words)
                )
                yield _deduplicate_passages(unresolved)
                placeholders = pa.nulls(len(spans), pa.binary()), _empty_repeat_lists(
                    len(spans)
                )
                yield pa.record_batch(
                    [spans["id"], *spans.columns, *placeholders], unresolved.schema
                )

    return candidates_df.mapInArrow(extract_passages, _PASSAGE_SCHEMA)


def _extract_batch_passages(
    documents: pa.RecordBatch, hot_fingerprints: np.ndarray, min_words: int
) -> pa.RecordBatch:
    """Return the passages whose anchor fingerprints appear in their document's `marks`."""
    words = TokenizedTexts(documents["text"])
    starts, doc_indices, blocks = _anchored_windows(words, min_words)
    fingerprints = blocks.astype(np.int32)
    shared_fingerprints = documents["marks"]
    shared_doc_indices = np.repeat(
        np.arange(len(shared_fingerprints)), shared_fingerprints.value_lengths()
    )
    is_shared = _is_in(
        (doc_indices << 32) + fingerprints,
        (shared_doc_indices << 32) + shared_fingerprints.flatten().to_numpy(),
    )
    starts = starts[is_shared]
    doc_indices = doc_indices[is_shared]
    blocks = blocks[is_shared]
    is_hot = _is_in(fingerprints[is_shared], hot_fingerprints)
    if is_hot.any():
        blocks[is_hot] = words.gram_hashes(min_words)[starts[is_hot]]

    runs = run_offsets(blocks, doc_indices, starts - np.arange(len(starts)))
    word_starts = starts[runs[:-1]]
    word_ends = starts[runs[1:] - 1] + min_words
    doc_indices = doc_indices[runs[:-1]]
    content = words.data.tobytes()
    byte_ranges = zip(
        words.starts[word_starts].tolist(), words.ends[word_ends - 1].tolist()
    )
    return pa.record_batch(
        {
            "block": blocks[runs[:-1]].view(np.int64),
            "id": documents["id"].take(doc_indices),
            "version": documents["version"].take(doc_indices),
            "start": (word_starts - words.first[doc_indices]).astype(np.int32),
            "end": (word_ends - words.first[doc_indices]).astype(np.int32),
            "text": pa.array(
                [content[start:end] for start, end in byte_ranges], pa.binary()
            ),
            "again": _empty_repeat_lists(len(word_starts)),
        }
    )


def _empty_repeat_lists(n_rows: int) -> pa.Array:
    """Return empty lists, since Spark is very slow to pass long runs of null lists to Python."""
    return list_array(np.zeros(0, np.int32), np.zeros(n_rows + 1))


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _resolve_exact_duplicates(
    passages: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Return the passages left to parse, and spans for exact copies of a smaller id's passage."""
    ids = passages["id"].to_numpy()
    text_codes = passages["text"].dictionary_encode().indices.to_numpy()
    min_ids = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, text_codes, ids)
    is_duplicate = ids > min_ids[text_codes]
    duplicates = passages.filter(is_duplicate)
    return passages.filter(~is_duplicate), _build_span_batch(
        duplicates, duplicates["start"].to_numpy(), duplicates["end"].to_numpy()
    )


def _deduplicate_passages(passages: pa.RecordBatch) -> pa.RecordBatch:
    """Collapse a document's identical passages into one row to avoid skew from repetitive text."""
    text_codes = passages["text"].dictionary_encode().indices.to_numpy()
    ids, versions, starts = (
        passages[name].to_numpy() for name in ("id", "version", "start")
    )
    order = np.lexsort((versions, ids, text_codes))
    runs = run_offsets(text_codes[order], ids[order], versions[order])
    first_rows = order[runs[:-1]]
    run_lengths = np.diff(runs)
    shifts = np.delete(
        starts[order] - np.repeat(starts[first_rows], run_lengths), runs[:-1]
    )
    repeat_offsets = list_array(shifts, lengths_to_offsets(run_lengths - 1))
    return (
        passages.take(first_rows)
        .drop_columns("again")
        .append_column("again", repeat_offsets)
    )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch], min_words: int
) -> Iterator[pa.RecordBatch]:
    """Parse a sorted partition, using each batch's complete anchor groups as a reference block."""

    def parse(passages: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        block_sizes = np.diff(run_offsets(passages["block"].to_numpy()))
        passages = passages.filter(np.repeat(block_sizes > 1, block_sizes))
        if len(passages):
            reference = ReferenceBlock(
                TokenizedTexts(passages["text"]), passages["id"].to_numpy()
            )
            rows, starts, lengths = reference.long_factors(min_words)
            starts += passages["start"].to_numpy()[rows]
            yield _build_span_batch(passages.take(rows), starts, starts + lengths)

    pending = []
    for batch in batches:
        yield batch.filter(batch["text"].is_null()).drop_columns(
            ["block", "text", "again"]
        )
        new_passages = batch.filter(batch["text"].is_valid())
        passages, spans = _resolve_exact_duplicates(
            pa.concat_batches([*pending, new_passages])
        )
        yield spans
        last_block_start = run_offsets(passages["block"].to_numpy())[-2:][0]
        pending = [passages[last_block_start:]]
        yield from parse(passages[:last_block_start])
    for passages in pending:
        yield from parse(passages)


def _build_span_batch(
    passages: pa.RecordBatch, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Expand each span to all occurrences of its passage, then merge them to shrink the shuffle."""
    repeated_rows = np.repeat(
        np.arange(len(passages)), passages["again"].value_lengths().fill_null(0)
    )
    all_rows = np.append(np.arange(len(passages)), repeated_rows)
    shifts = np.append(np.zeros(len(passages), int), passages["again"].flatten())
    starts = starts[all_rows] + shifts
    ends = ends[all_rows] + shifts
    ids = passages["id"].to_numpy()[all_rows]
    versions = passages["version"].to_numpy()[all_rows]
    order = np.lexsort((versions, ids))
    runs = run_offsets(ids[order], versions[order])
    doc_indices = np.repeat(np.arange(len(runs) - 1), np.diff(runs))
    doc_indices, starts, ends = _merge_spans(doc_indices, starts[order], ends[order])
    first_rows = order[runs[doc_indices]]
    return pa.record_batch(
        {
            "id": ids[first_rows],
            "version": versions[first_rows],
            "start": starts,
            "end": ends,
        }
    )


def _merge_spans(
    doc_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sort each document's spans and merge those that are adjacent or overlap."""
    starts = np.sort((doc_indices << 32) + starts)
    ends = np.sort((doc_indices << 32) + ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


def _remove_spans(text: Column, spans: Column) -> Column:
    @F.arrow_udf(_SPAN_REMOVAL_SCHEMA)
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, versions, spans in batches:
            for chunk in iter_slices(texts):
                yield _remove_spans_batch(
                    texts[chunk], versions[chunk].to_numpy(), spans[chunk]
                )

    # Marked nondeterministic so that Spark does not re-evaluate the UDF for a filter on its report.
    return remove_spans_udf.asNondeterministic()(text, F.hash(text), spans)


def _remove_spans_batch(
    texts: pa.Array, versions: np.ndarray, spans: pa.ListArray
) -> pa.StructArray:
    words = TokenizedTexts(texts)
    doc_indices = np.repeat(np.arange(len(texts)), spans.value_lengths().fill_null(0))
    span_versions, starts, ends = (
        field.to_numpy() for field in spans.flatten().flatten()
    )
    matches_version = span_versions == versions[doc_indices]
    doc_indices, starts, ends = _merge_spans(
        doc_indices[matches_version], starts[matches_version], ends[matches_version]
    )

    # Remove each span's trailing whitespace, and its leading whitespace too if it ends the text.
    word_starts = words.first[doc_indices] + starts
    word_ends = words.first[doc_indices] + ends
    is_at_end = word_ends == words.first[doc_indices + 1]
    previous_ends = np.where(
        starts > 0, words.ends[word_starts - 1], words.offsets[doc_indices]
    )
    byte_starts = np.where(is_at_end, previous_ends, words.starts[word_starts])
    byte_ends = np.where(
        is_at_end,
        words.offsets[doc_indices + 1],
        words.starts.take(word_ends, mode="clip"),
    )
    segment_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=len(words.data),
    )
    retained_bytes = words.data[
        np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    ]

    span_offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
    cleaned_texts = binary_array(
        retained_bytes,
        words.offsets - lengths_to_offsets(byte_ends - byte_starts)[span_offsets],
    )
    fields = {
        "text": pc.if_else(texts.is_valid(), cleaned_texts.view(pa.string()), None),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": list_array(
            pa.StructArray.from_arrays([starts, ends], ["start", "end"]), span_offsets
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
