"""Detect license notices anywhere in a document using built-in Spark functions.

Texts and templates are split into overlapping windows of shingles, and each window is hashed into MinHash LSH
bands. A band collision makes the template a candidate for that window. Candidates are then verified exactly: a
span of the text not much longer than the template must contain most of the template's shingles.

The number of bands is chosen for the worst case. Two windows of ``w`` shingles that share even one have a
Jaccard similarity of at least ``1 / (2w - 1)``, and there are enough bands for such a pair to collide with the
required probability. This detects three-word notices; longer ones share many shingles across many windows.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.columns import (
    nested_literal,
    document_key,
    let,
    text_or_empty,
    unique_column_name,
)
from pedalflow.llm.license_templates import LicenseTemplate, standard_templates
from pedalflow.llm.staging import broadcast_if_few_rows, stage_small

# Match runs of letters or dotted numbers, so a version number is a single word.
WORD_PATTERN = r"\p{L}+|[0-9](?:[0-9.]*[0-9])?"
# Template shingles and bands are sent to every task, so cap the total template size.
MAX_TEMPLATE_CHARS = 1_000_000
_SHINGLED_TEMPLATES_SCHEMA = "array<struct<license: string, shingles: array<string>>>"


@dataclass(frozen=True)
class LicenseScanConfig:
    """Match threshold and MinHash LSH parameters for a license scan.

    Attributes:
        containment: Minimum fraction of a template's distinct shingles that a span must contain.
        shingle_words: Words per shingle. Shorter templates can never match.
        window: Shingles per window.
        stride: Distance between consecutive window starts, in shingles.
        band_rows: MinHash values per band. Higher values reduce false positives but need far more bands.
        collision_probability: Minimum probability that two windows sharing one shingle collide in any band.
    """

    containment: float = 0.8
    shingle_words: int = 3
    window: int = 8
    stride: int = 6
    band_rows: int = 1
    collision_probability: float = 0.999

    def __post_init__(self) -> None:
        if not (0 < self.stride < self.window and 0 < self.containment <= 1):
            raise ValueError(
                "Windows must overlap, and containment must be above 0 and at most 1."
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands needed to reach ``collision_probability``."""
        band_probability = (2 * self.window - 1) ** -self.band_rows
        return math.ceil(
            math.log1p(-self.collision_probability) / math.log1p(-band_probability)
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    config: LicenseScanConfig = LicenseScanConfig(),
) -> DataFrame:
    """Scan each full text and add sorted ``licenses`` and ``matches`` columns, replacing any existing ones.

    Each match has the ``license``, its ``containment``, and the span's zero-based ``first_word`` and
    ``last_word``. Each template produces one span per occurrence, and these spans do not overlap. When spans
    of different licenses overlap, the one with the highest count of matched minus missing shingles is kept;
    ties keep both. Null, empty or unmatched texts get empty arrays. Null ids, duplicate rows and other
    columns pass through, and an empty input returns an empty DataFrame.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARS} characters of templates at a time."
        )
    template_array = nested_literal(
        [template._asdict() for template in templates],
        "array<struct<license: string, text: string>>",
    )
    templates_df = docs.sparkSession.range(1).select(
        F.posexplode(template_array).alias("template", "entry")
    )
    templates_df = templates_df.select(
        "template", "entry.license", _words(F.col("entry.text")).alias("words")
    )
    band_index = (
        _compute_band_keys(templates_df, "template", config)
        .select("band_key", "template")
        .distinct()
    )

    key_col = unique_column_name(docs, "key")
    candidates_col = unique_column_name(docs, "candidates")
    tokenized_docs = docs.select(
        document_key().alias(key_col), _words(text_or_empty()).alias("words")
    )
    collisions = _compute_band_keys(tokenized_docs, key_col, config).join(
        F.broadcast(band_index), "band_key"
    )
    candidate_windows = F.collect_set(F.struct("template", "start"))
    candidates = stage_small(
        collisions.groupBy(key_col).agg(candidate_windows.alias(candidates_col))
    )

    template_rows = templates_df.select(
        "license", _build_shingles(F.col("words"), config).alias("shingles")
    ).collect()
    shingled_templates = nested_literal(
        [row.asDict() for row in template_rows], _SHINGLED_TEMPLATES_SCHEMA
    )
    doc_shingles = let(
        _words(text_or_empty()), lambda words: _build_shingles(words, config)
    )
    verified_matches = let(
        doc_shingles,
        lambda shingles: _verify_candidates(
            shingles, F.col(candidates_col), shingled_templates, config
        ),
    )
    return (
        docs.withColumn(key_col, document_key())
        .join(
            broadcast_if_few_rows(candidates, F.size(candidates_col)), key_col, "left"
        )
        .withColumn(
            "matches",
            F.when(F.isnull(candidates_col), F.array()).otherwise(
                let(verified_matches, _resolve_overlapping_matches)
            ),
        )
        .withColumn("licenses", F.array_sort(F.array_distinct("matches.license")))
        .drop(key_col, candidates_col)
    )


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _build_shingles(words: Column, config: LicenseScanConfig) -> Column:
    def build_shingle(start: Column) -> Column:
        return F.concat_ws(
            " ", *(words[start + offset] for offset in range(config.shingle_words))
        )

    last_start = F.size(words) - config.shingle_words
    return F.when(
        last_start >= 0, F.transform(F.sequence(F.lit(0), last_start), build_shingle)
    )


def _compute_band_keys(
    texts: DataFrame, id_col: str, config: LicenseScanConfig
) -> DataFrame:
    """Return one row per window and band, using plain expressions that compile to a single loop per text."""
    last_start = F.size("words") - config.shingle_words
    window_starts = F.when(
        last_start >= 0, F.sequence(F.lit(0), last_start, F.lit(config.stride))
    )

    def hash_shingle(offset: int) -> Column:
        # A window that runs past the end repeats the last shingle, which does not affect the MinHash.
        start = F.least(F.col("start") + offset, last_start)
        words = (
            F.get("words", start + word_offset)
            for word_offset in range(config.shingle_words)
        )
        return F.xxhash64(*words).alias(f"shingle_{offset}")

    def compute_minhash(band_row: int) -> Column:
        seed = F.col("band") * config.band_rows + band_row
        shingles = (F.col(f"shingle_{offset}") for offset in range(config.window))
        return F.least(*(F.xxhash64(shingle.bitwiseXOR(seed)) for shingle in shingles))

    return (
        texts.select(id_col, "words", F.explode(window_starts).alias("start"))
        .select(id_col, "start", *map(hash_shingle, range(config.window)))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1))))
        .select(
            id_col,
            "start",
            F.xxhash64(*map(compute_minhash, range(config.band_rows))).alias(
                "band_key"
            ),
        )
    )


def _verify_candidates(
    shingles: Column, candidates: Column, templates: Column, config: LicenseScanConfig
) -> Column:
    """Return each candidate template's non-overlapping spans that meet the containment threshold."""

    def verify_template(template_id: Column) -> Column:
        window_starts = F.filter(
            candidates, lambda candidate: candidate["template"] == template_id
        )["start"]
        positions = F.flatten(
            F.transform(
                window_starts,
                lambda start: F.sequence(start, start + config.window - 1),
            )
        )
        return _find_matching_spans(
            shingles, F.array_distinct(positions), templates[template_id], config
        )

    return F.flatten(
        F.transform(F.array_distinct(candidates["template"]), verify_template)
    )


def _find_matching_spans(
    shingles: Column, positions: Column, template: Column, config: LicenseScanConfig
) -> Column:
    """Return non-overlapping matching spans that start with a template shingle at one of ``positions``."""
    template_length = F.size(template["shingles"])
    # To allow for inserted words, a span may exceed the template length by the tolerance for missing shingles.
    max_span_length = F.ceil(template_length / config.containment).cast("int")
    word_count = template_length + config.shingle_words - 1
    min_containment = config.containment

    def match_template(template_shingles: Column) -> Column:
        def count_missing(start: Column, span_length: Column) -> Column:
            return F.size(
                F.array_except(
                    template_shingles, F.slice(shingles, start + 1, span_length)
                )
            )

        def score_span(start: Column) -> Column:
            # A span starting at the end of one occurrence can cover all of the next, whose start must win the tie.
            tiebreaker = count_missing(start, template_length).alias("slack")
            return F.struct(
                count_missing(start, max_span_length).alias("missing"),
                tiebreaker,
                start.alias("start"),
            )

        def compute_containment(span: Column) -> Column:
            return (F.size(template_shingles) - span["missing"]) / F.size(
                template_shingles
            )

        def build_match(span: Column) -> Column:
            last_shingle = (
                F.least(span["start"] + template_length, F.size(shingles)) - 1
            )
            return F.struct(
                span["start"].alias("first_word"),
                (last_shingle + config.shingle_words - 1).alias("last_word"),
                template["license"].alias("license"),
                compute_containment(span).alias("containment"),
                (F.size(template_shingles) - 2 * span["missing"]).alias("evidence"),
            )

        starts = F.filter(
            positions,
            lambda position: F.array_contains(
                template_shingles, F.get(shingles, position)
            ),
        )
        matching_spans = F.filter(
            F.transform(F.sort_array(starts), score_span),
            lambda span: compute_containment(span) >= min_containment,
        )
        return F.transform(
            let(
                matching_spans,
                lambda spans: _select_non_overlapping_spans(spans, word_count),
            ),
            build_match,
        )

    return let(F.array_distinct(template["shingles"]), match_template)


def _select_non_overlapping_spans(spans: Column, word_count: Column) -> Column:
    """Select as many non-overlapping spans as possible. Spans are sorted by start and ``word_count`` words long.

    Greedily taking the best span could pick one that straddles two occurrences. Instead, a forward pass finds
    each occurrence's earliest start, and a backward pass takes the best span from there that ends before the next.
    """

    def add_occurrence_start(acc: Column, start: Column) -> Column:
        overlaps_previous = start < F.get(acc, 0) + word_count
        return F.when(overlaps_previous, acc).otherwise(F.concat(F.array(start), acc))

    def add_best_span(acc: Column, min_start: Column) -> Column:
        max_start = F.coalesce(
            F.get(acc, 0)["start"] - word_count, F.element_at(spans, -1)["start"]
        )
        best_span = F.array_min(
            F.filter(spans, lambda span: span["start"].between(min_start, max_start))
        )
        return F.concat(F.array(best_span), acc)

    occurrence_starts = F.aggregate(
        spans["start"], F.array().cast("array<int>"), add_occurrence_start
    )
    return F.aggregate(occurrence_starts, F.slice(spans, 1, 0), add_best_span)


def _resolve_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a higher-scoring match of another license, and sort the rest by position."""

    def is_suppressed(match: Column) -> Column:
        def suppresses_match(other: Column) -> Column:
            is_disjoint = (other["first_word"] > match["last_word"]) | (
                match["first_word"] > other["last_word"]
            )
            is_conflict = ~is_disjoint & (other["license"] != match["license"])
            return is_conflict & (other["evidence"] > match["evidence"])

        return F.exists(matches, suppresses_match)

    resolved_matches = F.filter(matches, lambda match: ~is_suppressed(match))
    return F.array_sort(
        F.transform(resolved_matches, lambda match: match.dropFields("evidence"))
    )
