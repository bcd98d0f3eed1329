"""Rule-based quality filtering using only built-in Spark functions.

In addition to basic counts, each text's character-class and common-word histograms are compared with per-language
references by Jensen-Shannon distance. Keyword lists, all-caps text, symbol noise and repeated words are far from
every reference.
"""

import json
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    length,
    lit,
    ln,
    log2,
    median,
    posexplode,
    regexp_count,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from starloft.functions.evaluation import with_columns_once
from starloft.llm.frames import restore_columns, stash_columns
from starloft.session import run_concurrently
from starloft.sources.scratch import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_PLAIN_LETTER_CHARS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
# The character classes are plain letters, whitespace, these three (uppercase, digits, punctuation), and a catch-all.
_RARE_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r"""\p{Pd}\p{Pi}\p{Pf}.,;:!?'"()¡¿…、。，""",
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class LanguageReference(NamedTuple):
    """Reference profile for a language: relative frequencies of its character classes and most common words."""

    lang: str
    class_shares: Sequence[float]
    words: Sequence[str]
    word_shares: Sequence[float]


class QualityThresholds(NamedTuple):
    """Thresholds for rejecting a text."""

    # Base rules: reject texts with too few words, or too many words in repeated trigrams.
    min_words: int = 50
    max_repeat_percent: int = 50
    # Maximum Jensen-Shannon distances (0 to 1), beyond the sampling noise expected at the text's length.
    max_class_distance: float = 0.15
    max_word_distance: float = 0.22
    # Skip the distance check for histograms with fewer characters or words than this.
    min_histogram_chars: int = 200
    min_histogram_words: int = 50


def build_language_references(
    docs: DataFrame,
    common_words: int = 16,
    min_texts: int = 5,
    max_languages: int = 250,
) -> list[LanguageReference]:
    """Build a reference profile for each `lang` with at least `min_texts` non-empty texts, using all of its texts.

    Character-class frequencies are medians across texts, which makes them robust to outliers. Common words are the
    most frequent words made of plain letters, with ties broken alphabetically. Rows with a null `lang` or `text` are
    ignored, and rows are not deduplicated. Raises ValueError if more than `max_languages` languages qualify.
    """
    texts = docs.select("lang", "text").where("lang IS NOT NULL AND text != ''")

    def collect_median_class_freqs() -> list:
        freqs = _with_class_shares(texts).select("lang", posexplode("class_shares"))
        # Round to limit the number of distinct values the exact median has to track.
        medians = freqs.groupBy("lang", "pos").agg(
            median(F.round("col", 3)).alias("share"), F.count("*").alias("n")
        )
        ordered_freqs = sort_array(collect_list(struct("pos", "share")))["share"]
        return (
            medians.where(col("n") >= min_texts)
            .groupBy("lang")
            .agg(ordered_freqs)
            .limit(max_languages + 1)
            .collect()
        )

    def count_words() -> DataFrame:
        return materialize(
            texts.select("lang", explode(_words()).alias("word"))
            .groupBy("lang", "word")
            .count()
        )

    languages, counts = run_concurrently(
        docs.sparkSession, collect_median_class_freqs, count_words
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values")
    counts = counts.where(col("lang").isin([lang for lang, _ in languages]))
    totals = dict(counts.groupBy("lang").sum("count").collect())
    rank = row_number().over(Window.partitionBy("lang").orderBy(desc("count"), "word"))
    ranked = counts.where(
        col("word").rlike(rf"\A[{_PLAIN_LETTER_CHARS}]+\z")
    ).withColumn("rank", rank)
    top_words = sorted(
        ranked.where(col("rank") <= common_words).collect(), key=lambda row: row["rank"]
    )
    return [
        LanguageReference(
            lang,
            [freq / (sum(class_freqs) or 1) for freq in class_freqs],
            [row["word"] for row in top_words if row["lang"] == lang],
            [row["count"] / totals[lang] for row in top_words if row["lang"] == lang],
        )
        for lang, class_freqs in sorted(languages)
    ]


def apply_quality_rules(
    docs: DataFrame,
    references: Sequence[LanguageReference],
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's full `text`, replacing columns of the same names.

    - `n_words` counts tokens delimited by ASCII whitespace, and `word_chars` counts their code points.
    - `n_symbols` counts the characters `#*$%&|<>`.
    - `n_dup_lines` counts non-blank lines that duplicate an earlier line.
    - `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    - `base_failed` is true if the text fails the base rules in `thresholds`.
    - `reference` is the language that minimizes the sum of `class_distance` and `word_distance`, with ties broken
      alphabetically. All three are null if the text has no words or there are no references.
    - `kept` is true unless the base rules fail or a histogram with enough samples exceeds its distance threshold.

    Null text is treated as empty. Rows are evaluated independently, including duplicates.
    """
    df = _with_class_shares(
        stash_columns(docs, coalesce("text", lit("")).alias("text"))
    )
    df = _with_nearest_reference(_with_counts(df), references)

    def exceeds_threshold(
        distance_col: str, max_distance: float, size_col: str, min_size: int, bins: int
    ) -> Column:
        # A sample's divergence from its source distribution is approximately chi-squared / (8 * ln(2) * sample size).
        sampling_noise = try_divide(lit(2.0 * bins), 8 * ln(lit(2.0)) * col(size_col))
        return (
            (col(size_col) >= min_size)
            & (col(distance_col) ** 2 > max_distance**2 + sampling_noise)
        ).eqNullSafe(True)

    word_bins = max((len(reference.words) for reference in references), default=0)
    is_outlier = exceeds_threshold(
        "class_distance",
        thresholds.max_class_distance,
        "n_chars",
        thresholds.min_histogram_chars,
        len(_RARE_CHAR_CLASSES) + 2,
    ) | exceeds_threshold(
        "word_distance",
        thresholds.max_word_distance,
        "n_words",
        thresholds.min_histogram_words,
        word_bins,
    )
    base_failed = expr(
        f"n_words < {thresholds.min_words} OR 100 * n_repeat_words > {thresholds.max_repeat_percent} * n_words"
    )
    reference_cols = {
        name: col(name) for name in ("reference", "class_distance", "word_distance")
    }
    return restore_columns(
        df,
        *COUNT_COLUMNS,
        base_failed=base_failed,
        kept=~(base_failed | is_outlier),
        **reference_cols,
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two probability arrays that each sum to 1."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    return sqrt(
        greatest(
            _array_sum(
                zip_with(left, right, lambda p, q: kl_term(p, q) + kl_term(q, p))
            )
            / 2,
            lit(0.0),
        )
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _words() -> Column:
    return array_remove(split("text", f"[{_WHITESPACE_CHARS}]"), "")


def _with_class_shares(df: DataFrame) -> DataFrame:
    """Add `n_chars`, `spaces`, `class_shares` and `rare` (the text with plain letters and whitespace removed).

    Each class is counted by removing it and comparing lengths. The most frequent classes are removed first, using the
    cheapest patterns.
    """
    df = with_columns_once(
        df, {"n_chars": length("text"), "rest": regexp_replace("text", "[a-z]+", "")}
    )
    df = with_columns_once(
        df, {"visible": regexp_replace("rest", f"[{_WHITESPACE_CHARS}]+", "")}
    )
    rare_chars = regexp_replace("visible", f"[{_PLAIN_LETTER_CHARS}]+", "")
    df = with_columns_once(
        df, {"spaces": length("rest") - length("visible"), "rare": rare_chars}
    )
    remainders = [col("rare")]
    for char_class in _RARE_CHAR_CLASSES:
        remainders.append(regexp_replace(remainders[-1], f"[{char_class}]+", ""))
    remaining_lengths = [
        col("n_chars"),
        col("spaces") + length("rare"),
        *map(length, remainders),
        lit(0),
    ]
    freqs = [
        try_divide(before - after, "n_chars")
        for before, after in pairwise(remaining_lengths)
    ]
    return with_columns_once(df, {"class_shares": array(*freqs)})


def _with_counts(df: DataFrame) -> DataFrame:
    """Add the `COUNT_COLUMNS` and `hashes`, the word hashes that later steps use in place of the words."""
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    df = with_columns_once(df, {"words": _words(), "lines": lines})
    counts = {
        "n_words": size("words"),
        "word_chars": col("n_chars") - col("spaces"),
        "n_symbols": regexp_count("rare", lit(_SYMBOL_PATTERN)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    counts = {name: count.cast("long") for name, count in counts.items()}
    df = with_columns_once(
        df, counts | {"hashes": expr("transform(words, word -> xxhash64(word))")}
    )

    # Sort so that identical trigrams are adjacent, which keeps the cost at O(n log n) even for long texts.
    shifted_hashes = [
        expr(f"slice(hashes, {start}, greatest(size(hashes) - 2, 0))")
        for start in (1, 2, 3)
    ]
    trigrams = arrays_zip(
        *shifted_hashes, expr("sequence(0, greatest(size(hashes) - 3, 0))")
    )
    df = with_columns_once(df, {"windows": sort_array(trigrams)})
    matches_previous = " AND ".join(
        f"get(windows, i).`{offset}` = get(windows, i - 1).`{offset}`"
        for offset in (2, 1, 0)
    )
    positions = ", ".join(
        f"windows[{index}].`3` + {offset}"
        for index in ("i - 1", "i")
        for offset in range(3)
    )
    repeated_positions = f"flatten(transform(filter(sequence(1, size(windows)), i -> {matches_previous}), i -> array({positions})))"
    return with_columns_once(
        df,
        {"n_repeat_words": expr(f"bigint(size(array_distinct({repeated_positions})))")},
    )


def _with_nearest_reference(
    df: DataFrame, references: Sequence[LanguageReference]
) -> DataFrame:
    schema = "array<struct<lang: string, class_shares: array<double>, word_shares: array<double>>>"
    reference_array = from_json(
        lit(json.dumps([reference._asdict() for reference in references])), schema
    )
    word_hashes = [
        [xxhash64(lit(word)) for word in reference.words] for reference in references
    ]
    hash_arrays = array(*[array(*hashes) for hashes in word_hashes]).cast(
        "array<array<long>>"
    )

    # Count each common word by its run length in the sorted array.
    common_hashes = F.filter(
        "hashes",
        lambda word: word.isin(
            [word_hash for hashes in word_hashes for word_hash in hashes]
        ),
    )
    df = with_columns_once(df, {"common": sort_array(common_hashes)})
    run_ends = "array_compact(transform(common, (word, i) -> if(word = get(common, i + 1), NULL, i + 1)))"
    df = with_columns_once(df, {"ends": expr(run_ends)})
    run_freqs = (
        "transform(ends, (end, i) -> (end - coalesce(get(ends, i - 1), 0)) / n_words)"
    )
    df = with_columns_once(
        df, {"shares": expr(f"map_from_arrays(array_distinct(common), {run_freqs})")}
    )
    observed_freqs = transform(
        hash_arrays,
        lambda words: transform(words, lambda w: coalesce(col("shares")[w], lit(0.0))),
    )
    df = with_columns_once(df, {"word_shares": observed_freqs})

    def append_other_bin(freqs: Column) -> Column:
        return concat(freqs, array(greatest(1 - _array_sum(freqs), lit(0.0))))

    def compute_distances(reference: Column, word_freqs: Column) -> Column:
        return struct(
            reference["lang"].alias("reference"),
            jensen_shannon_distance(
                col("class_shares"), reference["class_shares"]
            ).alias("class_distance"),
            jensen_shannon_distance(
                append_other_bin(word_freqs), append_other_bin(reference["word_shares"])
            ).alias("word_distance"),
        )

    def key_by_total_distance(candidate: Column) -> Column:
        return struct(
            candidate["class_distance"] + candidate["word_distance"],
            candidate.alias("found"),
        )

    nearest = array_min(
        transform(
            zip_with(reference_array, "word_shares", compute_distances),
            key_by_total_distance,
        )
    )["found"]
    return df.select("*", inline(array(when(col("n_words") > 0, nearest))))
