"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

This is an exact set-similarity join based on Xiao, Wang, Lin and Yu (2008). Identical token sets are
deduplicated first. The distinct sets are joined on their rare prefix tokens, the length, positional and signature
filters prune nearly all pairs, and the rest are verified by the Jaccard similarity of their full token sets.

One earlier match is enough to remove a line. The first round therefore verifies only a few candidates per
line, so the cost of a near-duplicate cluster is linear in its size. The few unmatched lines with candidates
remaining go through further rounds with a growing candidate limit, until every line is decided.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.llm.columns import (
    WHITESPACE_PATTERN,
    document_key,
    let,
    unique_column_name,
    expand_struct,
)
from pedalflow.llm.line_sets import (
    LINE_ID_SCHEMA,
    RARITY_SLOTS,
    build_distinct_line_sets,
    get_line_tokens,
    group_line_numbers_by_document,
)
from pedalflow.llm.prefix_index import pack_entries, find_tile_candidates
from pedalflow.llm.staging import broadcast_if_few_rows, bucket_count, stage_small
from pedalflow.llm.tiles import (
    assign_covering_tiles,
    find_skewed_buckets,
    assign_disjoint_tiles,
)

JACCARD_THRESHOLD = 0.8
BLANK_LINE_PATTERN = rf"\A(?:{WHITESPACE_PATTERN})?\z"
TILE_ENTRIES = 400_000
# A typical bucket fills only part of a tile, so only a heavily skewed token causes a split.
BUCKETS_PER_TILE = 8
INITIAL_CANDIDATE_LIMIT = 4
CANDIDATE_GROWTH_FACTOR = 64


def remove_duplicate_lines(
    docs: DataFrame,
    threshold: float = JACCARD_THRESHOLD,
    rarity_slots: int = RARITY_SLOTS,
    tile_entries: int = TILE_ENTRIES,
) -> DataFrame:
    """Deduplicate lines in ``text`` and set ``n_chars``, ``n_lines`` and ``removed_lines``, keeping all rows.

    A line is removed if its ASCII-lowercased words have a Jaccard similarity of at least ``threshold`` with
    those of any earlier line, even one that is itself removed. Lines are ordered by ``doc_id``, nulls last,
    then by line number. A hash of the text breaks ties between equal ids; rows with the same id and text
    count as one document and get the same result. Blank lines are kept, and a null text stays null and has no
    lines. Lines are compared in full regardless of length, and an empty input returns an empty DataFrame.

    ``n_lines`` is the line count before deduplication, and ``removed_lines`` lists the zero-based numbers of
    the removed lines. Existing columns with these names are replaced and all others kept. ``rarity_slots`` and
    ``tile_entries`` size the word count table and the tasks; they never change the result.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    exact_threshold = Fraction(threshold).limit_denominator(10**6)
    line_sets = build_distinct_line_sets(docs, exact_threshold, rarity_slots)
    duplicates = broadcast_if_few_rows(
        _find_near_duplicate_lines(docs, line_sets, exact_threshold, tile_entries)
    )
    key_col = unique_column_name(docs, "key")
    retained_col = unique_column_name(docs, "kept")
    retained_lines = group_line_numbers_by_document(
        line_sets.join(duplicates, "line", "left_anti")
    ).toDF(key_col, retained_col)
    joined = docs.withColumn(key_col, document_key()).join(
        retained_lines, key_col, "left"
    )
    doc_lines = F.coalesce(F.split("text", "\n"), F.array())
    cleaned = let(
        doc_lines,
        lambda lines: _build_cleaned_text(lines, F.coalesce(retained_col, F.array())),
    )
    deduplicated = expand_struct(joined, cleaned).drop(key_col, retained_col)
    return deduplicated.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_duplicate_lines(
    docs: DataFrame, threshold: float = JACCARD_THRESHOLD
) -> DataFrame:
    """Apply ``remove_duplicate_lines`` without adding columns, and drop documents that lose all their words."""
    packed = docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.col("n_chars"))
    is_emptied = (F.size("removed_lines") > 0) & F.col("text").rlike(BLANK_LINE_PATTERN)
    # Drop rows with explode, because a filter would be pushed down and evaluate the cleaning expression twice.
    retained_row = F.explode(F.when(~is_emptied, F.array(row))).alias("kept")
    return (
        remove_duplicate_lines(packed, threshold).select(retained_row).select("kept.*")
    )


def _build_cleaned_text(lines: Column, retained_numbers: Column) -> Column:
    line_numbers = F.transform(lines, lambda _, line_no: line_no)

    def remove_lines(removed_numbers: Column) -> Column:
        text = F.array_join(
            F.transform(
                F.array_except(line_numbers, removed_numbers),
                lambda line_no: lines[line_no],
            ),
            "\n",
        )
        return F.struct(
            F.when(F.size(lines) > 0, text).alias("text"),
            F.size(lines).alias("n_lines"),
            removed_numbers.alias("removed_lines"),
        )

    return let(
        F.filter(
            F.array_except(line_numbers, retained_numbers),
            lambda line_no: ~lines[line_no].rlike(BLANK_LINE_PATTERN),
        ),
        remove_lines,
    )


def _find_near_duplicate_lines(
    docs: DataFrame, line_sets: DataFrame, threshold: Fraction, tile_entries: int
) -> DataFrame:
    duplicates = line_sets.select("line").limit(0)
    active_sets = line_sets.withColumns(
        {"first_position": F.lit(0), "is_probe": F.lit(True)}
    )
    candidate_limit = INITIAL_CANDIDATE_LIMIT
    while True:
        results = _verify_candidates(
            docs,
            _generate_candidate_pairs(
                active_sets, threshold, candidate_limit, tile_entries
            ),
            threshold,
        )
        duplicates = duplicates.union(results.filter("is_matched").select("line"))
        undecided = results.filter("has_more AND NOT is_matched").select("line")
        if undecided.isEmpty():
            return duplicates
        active_sets = _filter_entries_for_undecided(undecided, line_sets)
        candidate_limit = candidate_limit * CANDIDATE_GROWTH_FACTOR


def _generate_candidate_pairs(
    line_sets: DataFrame, threshold: Fraction, candidate_limit: int, tile_entries: int
) -> DataFrame:
    """Return distinct (``line``, ``earlier``) candidate pairs. A null ``earlier`` marks a truncated search."""
    (entry_count,) = line_sets.agg(F.sum(F.size("prefix"))).first()
    num_buckets = bucket_count(
        line_sets.sparkSession, entry_count or 0, tile_entries // BUCKETS_PER_TILE
    )
    tokens = line_sets.select(
        "is_probe", F.lit(True).alias("is_target"), F.explode("prefix").alias("token")
    )
    skewed_buckets = find_skewed_buckets(
        tokens.withColumn("bucket", F.pmod("token", F.lit(num_buckets))), tile_entries
    )
    packed_entries = line_sets.mapInArrow(
        lambda batches: (pack_entries(batch, num_buckets) for batch in batches),
        "bucket bigint, is_probe boolean, entries binary",
    ).withColumn("is_target", F.lit(True))
    # Every line is a probe in the first round, so replicating them across a skewed bucket would be quadratic.
    if candidate_limit == INITIAL_CANDIDATE_LIMIT:
        tiles = assign_disjoint_tiles(
            packed_entries, skewed_buckets, F.xxhash64("entries")
        )
    else:
        tiles = assign_covering_tiles(
            packed_entries, skewed_buckets, F.xxhash64("entries")
        ).withColumn("is_partial", F.lit(False))
    pairs = tiles.groupBy("bucket", "tile").applyInArrow(
        lambda tile: find_tile_candidates(tile, threshold, candidate_limit),
        f"line {LINE_ID_SCHEMA}, earlier {LINE_ID_SCHEMA}",
    )
    return stage_small(pairs.distinct())


def _verify_candidates(
    docs: DataFrame, pairs: DataFrame, threshold: Fraction
) -> DataFrame:
    """Flag whether each line in ``pairs`` has a match (``is_matched``) or unchecked candidates (``has_more``)."""
    complete_pairs = pairs.filter("earlier IS NOT NULL")
    tokens = get_line_tokens(
        docs, complete_pairs.select(F.explode(F.array("line", "earlier")).alias("line"))
    )
    pair_tokens = complete_pairs.join(tokens.toDF("earlier", "theirs"), "earlier").join(
        tokens, "line"
    )
    overlap = F.size(F.array_intersect("tokens", "theirs")).cast("bigint")
    total_size = F.size("tokens").cast("bigint") + F.size("theirs")
    is_similar = (
        overlap * sum(threshold.as_integer_ratio()) >= total_size * threshold.numerator
    )
    pair_results = pair_tokens.select(
        "line", is_similar.alias("is_similar")
    ).unionByName(
        pairs.filter("earlier IS NULL").select("line"), allowMissingColumns=True
    )
    line_results = pair_results.groupBy("line").agg(
        (F.count_if("is_similar") > 0).alias("is_matched"),
        F.bool_or(F.isnull("is_similar")).alias("has_more"),
    )
    return stage_small(line_results)


def _filter_entries_for_undecided(
    undecided: DataFrame, line_sets: DataFrame
) -> DataFrame:
    """Return one row per index entry for the undecided lines' prefix tokens. Only those lines are probes."""
    probes = broadcast_if_few_rows(undecided.withColumn("is_probe", F.lit(True)))
    probe_tokens = stage_small(
        line_sets.join(probes, "line")
        .select(F.explode("prefix").alias("token"))
        .distinct()
    )
    entries = line_sets.select(
        "*", F.posexplode("prefix").alias("first_position", "token")
    )
    matching_entries = (
        entries.join(broadcast_if_few_rows(probe_tokens), "token")
        .join(probes, "line", "left")
        .fillna(False)
    )
    return stage_small(
        matching_entries.withColumn("prefix", F.array("token")).drop("token")
    )
