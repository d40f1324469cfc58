"""Document quality filtering based on compression ratio bands.

The compression ratio of prose falls in a narrow band that depends on length and language. Text
below the band is repetitive (menus, tables, keyword spam); text above it is noise (encoded blobs).
Bands are fitted on the distinct texts of the whole corpus and always include a fixed baseline range
for ordinary prose. Each document is checked both as a whole and in fixed-size chunks, so repetitive
and noisy sections cannot average out. No text is shuffled as long as the band table can be
broadcast.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from latewing.llm import corpus, tasks
from latewing.operators.lookup import join_lookup
from latewing.sources.staging import stage

_SYMBOLS = "[#*$%&|<>]"
_BANDS_PER_DOUBLING = 4
_LEVEL = 3

# Fixed size of zstandard's frame and code tables, regardless of text length.
_OVERHEAD_BYTES = 48

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_THRESHOLD_COLUMNS = (
    "lowest_ratio",
    "highest_ratio",
    "lowest_chunk_ratio",
    "highest_chunk_ratio",
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Ratios are compressed size divided by uncompressed size.

    Attributes:
        min_words: minimum word count to pass the base rules.
        max_repeat_percent: maximum percentage of words in repeated trigrams to pass the base rules.
        chunk_bytes: chunk size. The last chunk is aligned to the end of the text and may overlap.
        tolerance: allowed relative deviation below and above a band's median ratio. It is widened
            for short texts and sparse bands, as both are noisier.
        quartile_widths: allowed deviation as a multiple of the distance from the median to the
            nearer quartile, used when it exceeds the tolerance.
        chunk_tolerance: allowed relative deviation below and above a band's median chunk ratio.
        max_bad_chunk_share: maximum fraction of a document's chunks outside that range.
        outer_ratios: hard limits, excluding format overhead, that apply even to a band dominated by
            low-quality text.
        prose_curve: coefficients (a, b) of ``a + b / sqrt(n)``, the expected ratio of n bytes of
            prose. Regardless of its data, a band covers both tolerances around this ratio.
        plausible_factors: texts outside these multiples of the expected ratio are evaluated but
            excluded from fitting. Other scripts compress differently, so the range is widened by
            the number of bytes per character.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    chunk_bytes: int = 1024
    tolerance: tuple[float, float] = (0.05, 0.2)
    quartile_widths: float = 6.0
    chunk_tolerance: tuple[float, float] = (0.4, 0.3)
    max_bad_chunk_share: float = 0.35
    outer_ratios: tuple[float, float] = (0.15, 0.8)
    prose_curve: tuple[float, float] = (0.385, 4.7)
    plausible_factors: tuple[float, float] = (0.7, 1.25)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, quality metrics, ``kept`` and any rejection ``reason`` for each input row.

    ``docs`` has ``doc_id``, ``text`` and optionally ``lang``; other columns are ignored. Null text
    is treated as empty, has no ratio and fails the base rules. A null language gets its own bands.
    Rows are evaluated individually, so duplicates and null ids are preserved. Empty input produces
    empty output.
    """
    # The metrics are small without the text, so stage them to avoid a second scan.
    metrics = stage(_compute_metrics(docs, rules, F.col("doc_id"))).rows
    return _apply_rules(metrics, rules).withColumnRenamed("carried", "doc_id")


def drop_rejected(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns unchanged."""
    return (
        _apply_rules(_compute_metrics(docs, rules, F.struct("*")), rules)
        .filter("kept")
        .select("carried.*")
    )


def compression_bands(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the ratio thresholds for each ``language`` and length ``band`` in the corpus.

    Thresholds are fitted on the ``n_docs`` distinct texts that pass the base rules and have a
    plausible ratio. A band with no such texts has a null ``median_ratio`` and falls back to the
    baseline thresholds for prose.
    """
    return _fit_bands(_compute_metrics(docs, rules, F.lit(0)), rules)


def _fit_bands(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    length = F.pow(2.0, F.col("band") / _BANDS_PER_DOUBLING)
    baseline = _expected_prose_ratio(length, rules)
    chunk_baseline = _expected_prose_ratio(F.lit(rules.chunk_bytes), rules)
    (min_factor, max_factor), char_bytes = rules.plausible_factors, F.col(
        "bytes_per_char"
    )
    is_plausible = F.col("ratio").between(
        baseline * min_factor / char_bytes, baseline * max_factor * char_bytes
    )
    # Rounding to three decimals limits exact quantiles to a few hundred counters per band.
    sample = F.struct(
        "text_hash",
        F.expr("round(ratio, 3) AS ratio"),
        F.expr(
            "round(get(sort_array(chunk_ratios), size(chunk_ratios) DIV 2), 3) AS chunk_ratio"
        ),
    )
    samples = metrics.select(
        "language",
        "band",
        F.when(~F.col("base_failed") & is_plausible, sample).alias("vote"),
    ).distinct()
    bands = samples.groupBy("language", "band").agg(
        F.count("vote").alias("n_docs"),
        F.percentile("vote.ratio", [0.25, 0.5, 0.75]).alias("quartiles"),
        F.median("vote.chunk_ratio").alias("chunk_ratio"),
    )

    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    length_noise = 1.5 / F.sqrt(length)
    noise = length_noise + F.try_divide(F.lit(0.1), F.sqrt("n_docs"))
    # Low-quality text skews one side of a band, so estimate the spread from the narrower side.
    spread = rules.quartile_widths * F.least(median - q1, q3 - median)
    margin_below, margin_above = (
        F.greatest(spread, median * (tol + noise)) for tol in rules.tolerance
    )
    # Near duplicates count separately and can dominate the median; ordinary prose must still pass.
    baseline_below, baseline_above = (
        baseline * (tol + length_noise) for tol in rules.tolerance
    )
    chunk_median, (chunk_below, chunk_above) = (
        F.col("chunk_ratio"),
        rules.chunk_tolerance,
    )
    floor, ceiling = rules.outer_ratios
    overhead = _OVERHEAD_BYTES / length
    chunk_overhead = F.lit(_OVERHEAD_BYTES / rules.chunk_bytes)
    limits = (
        F.greatest(
            F.least(median - margin_below, baseline - baseline_below), floor + overhead
        ),
        F.least(
            F.greatest(median + margin_above, baseline + baseline_above),
            ceiling + overhead,
        ),
        F.greatest(
            F.least(chunk_median, chunk_baseline) * (1 - chunk_below),
            floor + chunk_overhead,
        ),
        F.least(
            F.greatest(chunk_median, chunk_baseline) * (1 + chunk_above),
            ceiling + chunk_overhead,
        ),
    )
    limit_cols = [
        limit.alias(name)
        for name, limit in zip(_THRESHOLD_COLUMNS, limits, strict=True)
    ]
    return bands.select(
        "language", "band", "n_docs", median.alias("median_ratio"), *limit_cols
    )


def _expected_prose_ratio(n_bytes: Column, rules: QualityRules) -> Column:
    asymptote, coefficient = rules.prose_curve
    return asymptote + coefficient / F.sqrt(n_bytes)


def _apply_rules(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    bands = stage(_fit_bands(metrics, rules))
    ratio = F.col("ratio")
    chunk_ratios = F.col("chunk_ratios")
    n_bad_chunks = F.size(
        F.filter(
            chunk_ratios, lambda x: ~x.between(*map(F.col, _THRESHOLD_COLUMNS[2:]))
        )
    )
    reason = (
        F.when(F.col("is_short"), "too_short")
        .when(F.col("base_failed"), "repeated_words")
        .when(ratio < F.col("lowest_ratio"), "repetitive")
        .when(ratio > F.col("highest_ratio"), "incompressible")
        .when(
            n_bad_chunks > rules.max_bad_chunk_share * F.size(chunk_ratios),
            "bad_chunks",
        )
    )
    return join_lookup(
        metrics, bands, on=["language", "band"], take=_THRESHOLD_COLUMNS
    ).select(
        "carried",
        *_COUNT_COLUMNS,
        "base_failed",
        reason.isNull().alias("kept"),
        reason.alias("reason"),
        "ratio",
        *_THRESHOLD_COLUMNS[:2],
        F.size(chunk_ratios).alias("n_chunks"),
        n_bad_chunks.alias("n_bad_chunks"),
    )


def _compute_metrics(
    docs: DataFrame, rules: QualityRules, passthrough: Column
) -> DataFrame:
    """Replace each row's text with its compression ratios, counts and base rule results."""
    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(corpus.WORD))
    n_spaces = sum(
        F.octet_length(text) - _bytes_without(text, char) for char in corpus.WHITE_SPACE
    )
    counts = (
        corpus.count_words(text),
        F.char_length(text) - n_spaces,
        F.regexp_count(text, F.lit(_SYMBOLS)),
        F.size(lines) - F.size(F.array_distinct(lines)),
        F.arrow_udf(_count_repeat_words, "bigint")(text),
    )
    metrics = _with_ratios(docs, rules, passthrough).withColumns(
        {
            name: count.cast("bigint")
            for name, count in zip(_COUNT_COLUMNS, counts, strict=True)
        }
    )

    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    return metrics.withColumns(
        {
            "is_short": is_short,
            "base_failed": is_short | is_repetitive,
            "text_hash": F.xxhash64(text),
            "bytes_per_char": F.try_divide(F.octet_length(text), F.char_length(text)),
        }
    ).drop("text")


def _bytes_without(text: Column, character: str) -> Column:
    return F.octet_length(F.replace(text, F.lit(character)))


def _with_ratios(
    docs: DataFrame, rules: QualityRules, passthrough: Column
) -> DataFrame:
    tasks.ship_library(docs.sparkSession)
    chunk_size = rules.chunk_bytes

    @F.arrow_udf("array<double>")
    def compression_ratios_udf(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(_LEVEL, write_content_size=False).compress

        def compute_ratios(text: bytes) -> list[float]:
            last_start = len(text) - chunk_size
            starts = (
                [*range(0, last_start, chunk_size), last_start]
                if last_start >= 0
                else []
            )
            overall = [len(compress(text)) / len(text)] if text else []
            return overall + [
                len(compress(text[i : i + chunk_size])) / chunk_size for i in starts
            ]

        ratios = [compute_ratios(text.as_py()) for text in texts.cast(pa.binary())]
        return pa.array(ratios, pa.list_(pa.float64()))

    language = corpus.text_or_empty("lang") if "lang" in docs.columns else F.lit("")
    df = docs.select(
        passthrough.alias("carried"),
        corpus.text_or_empty().alias("text"),
        language.alias("language"),
    )
    return df.withColumn("ratios", compression_ratios_udf("text")).selectExpr(
        "* EXCEPT (ratios)",
        f"floor({_BANDS_PER_DOUBLING} * log2(greatest(octet_length(text), 1))) AS band",
        "get(ratios, 0) AS ratio",
        "slice(ratios, 2, size(ratios)) AS chunk_ratios",
    )


def _count_repeat_words(texts: pa.Array) -> pa.Array:
    """Count the words in each text that belong to a trigram occurring more than once in it."""

    def count_repeated(words: list[bytes]) -> int:
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        return 3 + sum(min(curr - prev, 3) for prev, curr in zip(starts, starts[1:]))

    return pa.array(
        [count_repeated(text.as_py().split()) for text in texts.cast(pa.binary())],
        pa.int64(),
    )
