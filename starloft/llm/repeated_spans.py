"""Deduplicate passages across a corpus: short ones at sentence granularity, long ones at word granularity.

A span starts at each sentence and extends until it reaches the minimum sentence and word counts. Spans are compared
across the corpus by a 64-bit hash of their words. The sentences of every occurrence after the first are removed.

A long passage may be pasted mid-sentence or rewrapped, so every fixed-width sliding window of words is also a span.
A window's anchor (minimizer) is the minimum hash of its shorter word n-grams and is shared by many consecutive windows.
Identical windows have identical anchors, so comparing only windows with a repeated anchor finds every duplicate.

Consecutive windows with the same anchor form a segment. Duplicate segments are removed in full, so individual windows
are compared only when segments with the same anchor differ.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    collect_list,
    collect_set,
    count,
    expr,
    flatten,
    inline,
    isnotnull,
    isnull,
    lit,
    make_valid_utf8,
    size,
    struct,
    when,
)

from starloft.llm.frames import (
    document_key,
    expand_struct,
    passthrough_columns,
    materialize_with_cleanup,
    apply_text_udf,
    restore_columns,
    stash_columns,
)
from starloft.llm.words import (
    RollingHash,
    Words,
    build_list_array,
    offsets_to_group_ids,
    iter_text_batches,
    split_words,
    build_struct_array,
)
from starloft.operators.skew import lookup_join
from starloft.sources.scratch import materialize

# Longer sentences are split further, between identical words and about once every _WORDS_PER_BREAK words. Boundaries
# are content-defined, so a passage splits consistently, even without punctuation or inside another sentence.
_LONG_SENTENCE_WORDS = 16
_WORDS_PER_BREAK = 4

_RANGES_SCHEMA = "array<struct<start: int, end: int>>"
_SPANS_SCHEMA = "array<struct<span: long, start: int, end: int, again: boolean>>"
_SEGMENTS_SCHEMA = "array<struct<span: long, start: int, end: int, again: boolean, anchor: long, first: int, count: int>>"
_DOC_KEY_FIELDS = ("doc_id", "digest")


def remove_repeated_spans(
    docs: DataFrame,
    span_sentences: int = 3,
    span_words: int = 20,
    passage_words: int = 50,
) -> DataFrame:
    """Remove duplicate spans from `text` and add `removed`, their ranges as code point offsets into the original.

    Sentences end at line breaks and after words ending in `.`, `!` or `?`, optionally followed by a closing quote or
    bracket. A span has at least `span_sentences` sentences and `span_words` words, so common phrases are not treated
    as duplicates. Any `passage_words` consecutive words also form a span, so duplicates of that length are removed in
    full regardless of sentence and line boundaries. Matching ignores whitespace and ASCII case.

    The earliest occurrence in the document with the smallest `doc_id` (nulls last) is kept. Rows tied on that ID all
    keep it, and duplicate rows get the same result. Null and empty texts are unchanged, and rows are never dropped,
    even if all of their text is removed. An existing `removed` column is replaced.
    """
    removal_ranges = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _find_removal_ranges(docs, span_sentences, span_words, passage_words),
    )
    df = stash_columns(docs, document_key(docs)).join(removal_ranges, "doc", "left")
    # Only send texts with ranges to remove to the Python UDF.
    remove_ranges_udf = arrow_udf(
        _remove_ranges_batch, f"rest string, removed {_RANGES_SCHEMA}"
    )
    text = passthrough_columns(df)["text"]
    df = df.select(
        "*",
        expand_struct(
            remove_ranges_udf(when(isnotnull("cuts"), make_valid_utf8(text)), "cuts")
        ),
    )
    return restore_columns(df, "removed", text=coalesce("rest", text))


def _find_removal_ranges(
    docs: DataFrame, span_sentences: int, span_words: int, passage_words: int
) -> DataFrame:
    """Return the ranges of duplicate sentence spans and word windows for each `doc` that has any."""
    # Compute the key first: in the same `select` as a generator, it would rehash the full text for every span.
    spark, docs = docs.sparkSession, docs.select(document_key(docs), "text")
    extract_spans = partial(
        _extract_sentence_spans, span_sentences=span_sentences, span_words=span_words
    )
    sentence_ranges = materialize_with_cleanup(
        spark,
        lambda: _find_repeated_ranges(
            docs.select("doc", inline(apply_text_udf(extract_spans, _SPANS_SCHEMA)))
        ),
    )
    classified = materialize_with_cleanup(
        spark, lambda: _classify_segments(docs, passage_words)
    )
    segment_ranges, candidates = (
        classified.select("doc", name).where(size(name) > 0)
        for name in ("cuts", "stretches")
    )
    window_ranges = materialize_with_cleanup(
        spark,
        lambda: _find_repeated_ranges(
            _candidate_windows(docs, candidates, passage_words)
        ),
    )
    all_ranges = sentence_ranges.union(segment_ranges).union(window_ranges)
    return all_ranges.groupBy("doc").agg(flatten(collect_list("cuts")).alias("cuts"))


def _candidate_windows(docs: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """Expand the candidate segments in the `stretches` column into one span per window of `width` words."""

    def extract_in_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for batch, segments in batches:
            for texts in iter_text_batches(batch):
                yield _extract_windows(texts, segments[: len(texts)], width)
                segments = segments[len(texts) :]

    windows = arrow_udf(extract_in_batches, _SPANS_SCHEMA)(
        make_valid_utf8("text"), "stretches"
    )
    return docs.join(candidates, "doc").select("doc", inline(windows))


def _classify_segments(docs: DataFrame, width: int) -> DataFrame:
    """Return duplicate segment ranges (`cuts`) and segments needing window-level comparison (`stretches`) per `doc`."""
    segments = _stored(
        docs.select(
            "doc",
            inline(
                apply_text_udf(
                    partial(_extract_anchor_segments, width=width), _SEGMENTS_SCHEMA
                )
            ),
        )
    )
    anchor_matches = _shared(
        segments, "anchor", expr("min(span) != max(span) AS varies")
    )
    flagged = anchor_matches.where("varies OR NOT doc_id <=> first_id").drop("first_id")
    flagged = flagged.unionByName(
        segments.where("again").withColumn("varies", lit(False))
    )
    candidates_agg = expr(
        "sort_array(collect_set(if(varies, struct(first, count), NULL))) AS stretches"
    )
    return _aggregate_by_document(
        flagged.withColumn("place", expr("if(varies, NULL, place)")),
        docs,
        candidates_agg,
    )


def _find_repeated_ranges(spans: DataFrame) -> DataFrame:
    """Return the ranges covered by previously seen spans for each `doc` that has any."""
    materialized = _stored(spans)
    cross_doc_duplicates = (
        _shared(materialized, "span").where("NOT doc_id <=> first_id").drop("first_id")
    )
    return _aggregate_by_document(
        cross_doc_duplicates.unionByName(materialized.where("again")), spans
    )


def _stored(spans: DataFrame) -> DataFrame:
    """Materialize the spans with `doc` flattened and each range packed into a long (`place`).

    Spark writes, sorts and collects primitive columns faster than structs.
    """
    flattened = materialize(
        spans.select(
            *[f"doc.{name}" for name in _DOC_KEY_FIELDS], *spans.drop("doc").columns
        )
    )
    return flattened.withColumn(
        "place", expr("shiftleft(bigint(start), 32) + (end - start)")
    ).drop("start", "end")


def _shared(spans: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return spans with a non-unique `key`, plus its `first_id` and `extra_aggs`, ignoring repeats within a text."""
    first_occurrences = spans.where("NOT again")
    key_stats = first_occurrences.groupBy(key).agg(
        F.min("doc_id").alias("first_id"), count("*").alias("holders"), *extra_aggs
    )
    return lookup_join(
        first_occurrences,
        materialize(key_stats.where("holders > 1").drop("holders")),
        [key],
        [*_DOC_KEY_FIELDS, "place"],
    )


def _aggregate_by_document(
    spans: DataFrame, docs: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge span ranges into `cuts` and compute `extra_aggs` per `doc`, casting the key to its type in `docs`."""
    doc_key = (
        struct(isnull("doc_id"), *_DOC_KEY_FIELDS)
        .cast(docs.schema["doc"].dataType)
        .alias("doc")
    )
    aggregated = spans.groupBy(*_DOC_KEY_FIELDS).agg(
        collect_set("place").alias("cuts"), *extra_aggs
    )
    return (
        aggregated.select(doc_key, "*")
        .drop(*_DOC_KEY_FIELDS)
        .withColumn("cuts", arrow_udf(_covering_ranges, _RANGES_SCHEMA)("cuts"))
    )


def _covering_ranges(places: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent ranges in each list. Each input value packs a 32-bit start and a 32-bit length."""
    values = places.flatten().to_numpy()
    list_indices = pc.list_parent_indices(places).to_numpy()
    starts = (list_indices << 32) + (values >> 32)
    starts, ends = np.sort(starts), np.sort(starts + (values & 0xFFFFFFFF))
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    ranges = build_struct_array(
        start=starts[is_range_start].astype(np.int32),
        end=ends[np.roll(is_range_start, -1)].astype(np.int32),
    )
    return build_list_array(ranges, list_indices[is_range_start], len(places))


def sentence_boundaries(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Return the index of each sentence's first word in the batch, followed by the total word count."""
    last_byte = words.data[words.ends - 1]
    prev_byte = words.data[np.maximum(words.ends - 2, words.starts)]
    ends_sentence = np.isin(last_byte, list(b".!?")) | np.isin(
        last_byte, list(b"\"')]")
    ) & np.isin(prev_byte, list(b".!?"))
    is_boundary = np.concatenate([[True], ends_sentence])
    is_boundary[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_boundary[words.offsets] = True

    lengths = np.diff(np.flatnonzero(is_boundary))
    in_long_sentence = np.repeat(lengths > _LONG_SENTENCE_WORDS, lengths)
    is_hash_boundary = (hashes[:-1] ^ hashes[1:] >> 32) % _WORDS_PER_BREAK == 0
    is_boundary[1:-1] |= in_long_sentence[1:] & (
        is_hash_boundary | (hashes[:-1] == hashes[1:])
    )
    return np.flatnonzero(is_boundary)


def _words(texts: pa.Array) -> Words:
    return split_words(
        pc.ascii_lower(pc.replace_substring_regex(texts, "[。！？]", "\n"))
    )


def _extract_sentence_spans(
    texts: pa.Array, span_sentences: int, span_words: int
) -> pa.Array:
    """Return the sentence-aligned spans of each text."""
    words = _words(texts)
    hashes = words.hashes()
    boundaries = sentence_boundaries(words, hashes)
    sentence_offsets = np.searchsorted(boundaries, words.offsets)
    text_indices = offsets_to_group_ids(sentence_offsets)
    span_ends = np.maximum(
        np.arange(len(text_indices)) + span_sentences,
        np.searchsorted(boundaries, boundaries[:-1] + span_words),
    )
    valid_spans = np.flatnonzero(span_ends <= sentence_offsets[text_indices + 1])
    return _hash_spans(
        words,
        RollingHash(hashes),
        text_indices[valid_spans],
        boundaries[valid_spans],
        boundaries[span_ends[valid_spans]],
    )


def _extract_anchor_segments(texts: pa.Array, width: int) -> pa.Array:
    """Return one segment per anchor occurrence in each text, covering `count` windows starting at word `first`."""
    words = _words(texts)
    text_indices = words.owners()
    ngram_size = (width + 2) // 3
    positions = np.arange(len(text_indices) - ngram_size + 1)
    hashes = RollingHash(words.hashes())
    ngram_hashes = hashes.of(positions, positions + ngram_size)
    anchors = _sliding_minimum(ngram_hashes, width - ngram_size + 1)
    starts = np.flatnonzero(text_indices[width - 1 :] == text_indices[: len(anchors)])

    # Start a new segment when a smaller hash enters the window or the anchor leaves, even if an equal hash replaces it.
    is_segment_start = starts == words.offsets[text_indices[starts]]
    is_segment_start |= (anchors[starts] != anchors[starts - 1]) | (
        ngram_hashes[starts - 1] == anchors[starts - 1]
    )
    segment_starts = starts[is_segment_start]
    counts = np.diff(np.flatnonzero(is_segment_start), append=len(starts))
    relative_starts = segment_starts - words.offsets[text_indices[segment_starts]]
    fields = {
        "anchor": anchors[segment_starts],
        "first": relative_starts.astype(np.int32),
        "count": counts.astype(np.int32),
    }
    return _hash_spans(
        words,
        hashes,
        text_indices[segment_starts],
        segment_starts,
        segment_starts + counts - 1 + width,
        **fields,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_windows(texts: pa.Array, segments: pa.Array, width: int) -> pa.Array:
    """Return the sliding windows within each text's segments. Segments must be sorted by position."""
    words = _words(texts)
    segment_starts, counts = (
        field.to_numpy() for field in segments.flatten().flatten()
    )
    text_indices = (
        np.arange(len(texts)).repeat(segments.value_lengths().to_numpy()).repeat(counts)
    )
    starts = (
        words.offsets[text_indices]
        + (segment_starts - counts.cumsum() + counts).repeat(counts)
        + np.arange(len(text_indices))
    )
    return _hash_spans(
        words, RollingHash(words.hashes()), text_indices, starts, starts + width
    )


def _hash_spans(
    words: Words,
    hashes: RollingHash,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **fields: np.ndarray,
) -> pa.Array:
    """Hash the word ranges into a list of spans per text; `again` flags spans seen earlier in the same text."""
    span_hashes = hashes.of(starts, ends)
    order = np.argsort(span_hashes, kind="stable")
    is_duplicate = np.zeros(len(span_hashes), bool)
    is_duplicate[order[1:]] = (np.diff(span_hashes[order]) == 0) & (
        np.diff(text_indices[order]) == 0
    )
    start, end = words.character_ranges(starts, ends - 1)
    return build_list_array(
        build_struct_array(
            span=span_hashes, start=start, end=end, again=is_duplicate, **fields
        ),
        text_indices,
        len(words.offsets) - 1,
    )


def _remove_ranges_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    cleaned_texts = [None] * len(texts)
    removed = [[]] * len(texts)
    for row in pc.indices_nonzero(cuts.is_valid()).to_pylist():
        starts, ends = (bounds.to_pylist() for bounds in cuts[row].values.flatten())
        removed[row] = _merge_ranges(sorted(zip(starts, ends, strict=True)))
        cleaned_texts[row] = _remove_ranges(texts[row].as_py(), removed[row])
    return build_struct_array(
        rest=pa.array(cleaned_texts, pa.string()), removed=pa.array(removed, cuts.type)
    )


def _merge_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = ranges[:1]
    for start, end in ranges[1:]:
        if start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def _remove_ranges(text: str, ranges: list[tuple[int, int]]) -> str:
    """Remove the ranges and join the remaining parts with a newline if one adjoined the range, otherwise a space."""
    output_parts, whitespace = [], ""
    starts, ends = zip(*ranges, strict=True)
    for part_start, part_end in zip((0, *ends), (*starts, len(text)), strict=True):
        part = text[part_start:part_end]
        whitespace += part[: len(part) - len(part.lstrip())]
        if part.strip():
            output_parts += ["\n" if "\n" in whitespace else " ", part.strip()]
            whitespace = part[len(part.rstrip()) :]
    return "".join(output_parts[1:])
