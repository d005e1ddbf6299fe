"""Near-duplicate line removal across a corpus, using an exact set-similarity join.

The join is PPJoin (Xiao, Wang, Lin and Yu, 2008). With words sorted in a global order, rarest first, two similar
lines must share a token in their prefixes. Candidate pairs are pruned by length, positional and parity bitmap filters
(Sandes, Teodoro and Melo, 2020), none of which has false negatives. The remaining pairs are verified on their word sets.

One earlier match is enough to remove a line, so the pairs in a large duplicate cluster are never enumerated:

1. An aggregation removes exact duplicates, keeping the first occurrence.
2. A semi-join keeps the prefix tokens that have at least one candidate, short-circuiting on the first.
3. Each line is verified against the earliest line for each of its prefix tokens. This resolves most of a cluster.
4. Only lines that are still unmatched are joined with all their candidates. The length and positional filters are
   applied per size group first, so lines that only share a template are never paired.

Only built-in Spark expressions are used.
"""

import math
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_size,
    bit_or,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    explode,
    expr,
    flatten,
    floor,
    get,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    nullif,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from tremorline.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_exact_threshold,
    wrap_with_doc_key,
    max_candidate_size,
    min_overlap,
    unwrap_documents,
    checkpoint_step,
)
from tremorline.scratch import Checkpoint, ScratchSpace

SIMILARITY = 0.8

# Word frequencies are counted per hash bucket. The lookup table uses one byte per bucket and grows with the corpus up
# to 4 MB. Collisions overestimate frequencies, which can add candidates but never loses a match.
_LINES_PER_BUCKET = 8
_MIN_BUCKETS = 2**16
_MAX_BUCKETS = 2**22
# Counting this many buckets per row keeps the row count low enough for the aggregate's fast hash map.
_BUCKETS_PER_ROW = 16
# A token stores this many bits of the word's hash, with its frequency level (2 * log2(count)) in the bits above.
_HASH_BITS = 56
_WIDE_BITMAP_LONGS = 16
# Above this many words, a bitmap of two longs starts to produce false positives.
_WIDE_BITMAP_FROM = 150
_PLACE = [*DOC_KEY_COLUMNS, "line_no"]


def remove_repeated_lines(
    docs: DataFrame, scratch: ScratchSpace, similarity: float = SIMILARITY
) -> DataFrame:
    """Remove each line of `text` whose word set has a Jaccard similarity of at least `similarity` with an earlier line.

    Lines are split on line feeds. Words are split on ASCII whitespace and compared exactly. Lines are ordered by
    doc_id (nulls last), then by line number. Matching runs against the input, so the earlier line may itself be
    removed. Blank lines are kept, and a text with no duplicate lines is returned unchanged.

    All rows are returned, with `n_lines` and `n_removed` added or overwritten. A null text stays null and has zero
    lines; an empty text has one. Different texts with the same doc_id are ordered by hash. Rows with the same id and
    text are treated as one document and all get the same result.
    """
    keyed_docs = wrap_with_doc_key(docs)
    with ScratchSpace(docs.sparkSession) as temp_scratch:
        lines = checkpoint_step(temp_scratch, _get_distinct_lines(keyed_docs))
        duplicates = _find_near_duplicate_lines(
            lines, to_exact_threshold(similarity), temp_scratch
        )
        # A document's lines are spread across partitions, so partial aggregation before the shuffle only adds overhead.
        unique_lines = lines.rows.join(duplicates, "line", "left_anti").repartition(
            *DOC_KEY_COLUMNS
        )
        kept_by_doc = checkpoint_step(
            scratch,
            unique_lines.groupBy(*DOC_KEY_COLUMNS).agg(
                sort_array(collect_list("line_no")).alias("kept")
            ),
        )

    split_docs = (
        keyed_docs.drop("text")
        .join(kept_by_doc.rows.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left")
        .select(
            "row",
            coalesce("kept", array()).alias("kept"),
            split("row.text", "\n").alias("lines"),
        )
    )
    n_lines = coalesce(array_size("lines"), lit(0)).cast("long")
    deduplicated_text = array_join(
        transform("kept", lambda line_no: get("lines", line_no)), "\n"
    )
    return unwrap_documents(
        split_docs,
        text=when(n_lines == F.size("kept"), col("row.text")).otherwise(
            deduplicated_text
        ),
        n_lines=n_lines,
        n_removed=n_lines - F.size("kept"),
    )


def _get_distinct_lines(rows: DataFrame) -> DataFrame:
    """Return each distinct line's whitespace-normalised `words`, its first location and a unique id, `line`.

    Blank lines are never deduplicated and have null `words`.
    """
    text = col("text")
    # A plain byte search is several times faster than the regex.
    needs_normalising = reduce(
        or_,
        (
            contains(text.cast("binary"), lit(whitespace.encode()))
            for whitespace in [*"\t\v\f\r", "  "]
        ),
    )
    normalised_text = when(
        needs_normalising, regexp_replace(text, r"[ \t\x0B\f\r]+", " ")
    ).otherwise(text)
    lines = rows.select(
        *DOC_KEY_COLUMNS,
        posexplode(split(normalised_text, "\n")).alias("line_no", "words"),
    )
    words = nullif(trim("words"), lit(""))
    location = struct(*_PLACE)
    return (
        lines.groupBy(words.alias("words"), when(words.isNull(), location))
        .agg(F.min(location).alias("place"))
        .select(monotonically_increasing_id().alias("line"), "place.*", "words")
    )


def _find_near_duplicate_lines(
    lines: Checkpoint, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    non_blank_lines = lines.rows.filter(col("words").isNotNull())
    num_partitions = int(
        non_blank_lines.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    lines_per_task = lines.row_count / num_partitions + 1
    num_salts = _salt_count(lines_per_task, limit=num_partitions)
    num_buckets = min(
        max(2 ** (lines.row_count // _LINES_PER_BUCKET).bit_length(), _MIN_BUCKETS),
        _MAX_BUCKETS,
    )

    postings = _build_prefix_postings(non_blank_lines, num_buckets, threshold)
    postings = checkpoint_step(
        scratch, _postings_with_candidates(postings, lines_per_task, threshold)
    ).rows
    candidate_lines = checkpoint_step(
        scratch,
        _suspects(_prefilter_lines(non_blank_lines, postings, num_buckets), postings),
    ).rows
    enriched_postings = postings.join(candidate_lines.drop("words"), "line")
    entry = struct("place", *enriched_postings.drop("token", "place").columns)
    entries = checkpoint_step(
        scratch, enriched_postings.select("token", entry.alias("ours"))
    ).rows

    matched_lines = checkpoint_step(
        scratch,
        _verified(
            _join_earliest_entries(entries, num_salts), candidate_lines, threshold
        ),
    ).rows
    unmatched_entries = entries.join(
        matched_lines, col("ours.line") == col("line"), "left_anti"
    )
    return matched_lines.union(
        _verified(
            _join_size_compatible_entries(unmatched_entries, entries, num_salts),
            candidate_lines,
            threshold,
        )
    )


def _hash_words(words: str) -> Column:
    """Return the 64-bit hash of each word in a line."""
    return transform(split(words, " "), lambda word: xxhash64(word))


def _table(blocks: DataFrame, num_blocks: int, default_block: Column) -> Column:
    """Concatenate the `block` arrays in `id` order into a lookup array, using `default_block` for missing ids.

    The result is a scalar subquery because a literal would be printed in full in every query plan description.
    """
    indexed_block = struct("id", coalesce("block", default_block).alias("block"))
    return (
        blocks.sparkSession.range(num_blocks, numPartitions=1)
        .join(blocks.hint("merge"), "id", "left")
        .agg(flatten(sort_array(collect_list(indexed_block))["block"]))
        .scalar()
    )


def _frequency_levels(lines: DataFrame, num_buckets: int) -> Column:
    """Return a byte array with the frequency level of each word hash bucket, counted over all distinct lines."""
    counts = [
        expr(f"count(*) FILTER (WHERE slot = {slot})")
        for slot in range(_BUCKETS_PER_ROW)
    ]
    # Use only projections between the split and the aggregation, so codegen fuses them into one loop.
    levels = (
        lines.select(explode(split("words", " ")).alias("word"))
        .select(xxhash64("word").bitwiseAND(num_buckets - 1).alias("bucket"))
        .selectExpr(
            f"bucket >> {_BUCKETS_PER_ROW.bit_length() - 1} AS id",
            f"bucket & {_BUCKETS_PER_ROW - 1} AS slot",
        )
        .groupBy("id")
        .agg(
            array(*(floor(2 * log2(count + 1)).cast("byte") for count in counts)).alias(
                "block"
            )
        )
    )
    return _table(
        levels,
        num_buckets // _BUCKETS_PER_ROW,
        expr(f"array_repeat(0Y, {_BUCKETS_PER_ROW})"),
    )


def _parity_bitmap_part(hashes_col: str, part: int = 0, num_parts: int = 1) -> Column:
    """Compute one 64-bit part of a line's parity bitmap, in which each word flips one bit."""
    single_bits = ", ".join(f"shiftleft(1L, {bit})" for bit in range(64))
    left_padding, right_padding = (
        f"array_repeat(0L, {64 * num_longs})"
        for num_longs in (part, num_parts - 1 - part)
    )
    masks = expr(f"concat({left_padding}, array({single_bits}), {right_padding})")
    return aggregate(
        hashes_col,
        expr("0L"),
        lambda acc, word_hash: acc.bitwiseXOR(
            masks[word_hash.bitwiseAND(64 * num_parts - 1)]
        ),
    )


def _build_prefix_postings(
    lines: DataFrame, num_buckets: int, threshold: Fraction
) -> DataFrame:
    """Return one row per `token` in each line's prefix.

    `reach` is the maximum size of a matching line when this is the first token the two lines share.
    """

    def to_token(word_hash: Column) -> Column:
        level = coalesce(
            col("levels")[word_hash.bitwiseAND(num_buckets - 1)].cast("long"), lit(0)
        )
        return shiftleft(level, _HASH_BITS).bitwiseOR(
            shiftrightunsigned(word_hash, 64 - _HASH_BITS)
        )

    # Higher-order functions are interpreted and cost far more than sorting. Split the sorted hashes at a zero
    # sentinel so that each long of the bitmap only iterates over half of them.
    hashes = sort_array(array_distinct(concat(_hash_words("words"), expr("array(0L)"))))
    signature_cols = {
        "size": F.size("low") + F.size("high"),
        "bits0": _parity_bitmap_part("low"),
        "bits1": _parity_bitmap_part("high"),
    }
    size, position = col("size"), col("position")
    # The outer explode and non-nullable columns stop Catalyst from inferring filters and pushing them below the
    # array sort, which would then be recomputed for each filter.
    return (
        lines.select("line", hashes.alias("hashes"))
        .selectExpr("*", "int(array_position(hashes, 0L)) AS zero")
        .selectExpr(
            "line",
            "slice(hashes, 1, zero - 1) AS low",
            "slice(hashes, zero + 1, size(hashes) - zero) AS high",
        )
        .withColumns(
            signature_cols
            | {
                "hashes": concat("low", "high"),
                "levels": _frequency_levels(lines, num_buckets),
            }
        )
        .select(
            "line",
            *signature_cols,
            sort_array(transform("hashes", to_token)).alias("codes"),
        )
        .withColumn(
            "prefix", F.slice("codes", 1, size - min_overlap(size, threshold) + 1)
        )
        .select("*", posexplode_outer("prefix").alias("position", "token"))
        .select(
            "line",
            size,
            "bits0",
            "bits1",
            coalesce("token", lit(0)).alias("token"),
            coalesce(
                max_candidate_size(size, size - position, threshold), lit(0)
            ).alias("reach"),
        )
    )


def _salt_count(lines_per_task: float, limit: int) -> Column:
    """Return the number of salt values for a `token`, which is 1 unless its line count may exceed `lines_per_task`."""
    max_lines = F.pow(lit(2), (shiftright("token", _HASH_BITS) + 1) / 2)
    return least(ceil(max_lines / lines_per_task), lit(limit)).cast("int")


def _passes_candidate_filters(threshold: Fraction, wide: bool = False) -> Column:
    """Build a predicate that applies the length, positional and bitmap filters to the postings `ours` and `theirs`."""

    def bitmap_filter_sql(bitmap_cols: list[str]) -> str:
        hamming_distance = " + ".join(
            f"bit_count(ours.{bitmap_col} ^ theirs.{bitmap_col})"
            for bitmap_col in bitmap_cols
        )
        size_factor = threshold.denominator - threshold.numerator
        distance_factor = threshold.denominator + threshold.numerator
        return f"({hamming_distance}) * {distance_factor}L <= (ours.size + theirs.size) * {size_factor}L"

    # Evaluate the bitmap filter first: it rejects nearly every pair, which helps branch prediction.
    filters = [
        bitmap_filter_sql(["bits0", "bits1"]),
        "theirs.size <= ours.reach",
        "ours.size <= theirs.reach",
    ]
    if wide:
        filters.append(
            f"coalesce({bitmap_filter_sql([f'wide_bits[{part}]' for part in range(_WIDE_BITMAP_LONGS)])}, true)"
        )
    return expr(" AND ".join(filters))


def _postings_with_candidates(
    postings: DataFrame, lines_per_task: float, threshold: Fraction
) -> DataFrame:
    """Return the postings that pass the filters against another line. Postings of skewed tokens are always kept.

    Skewed tokens are salted by XOR with the line id, which preserves the frequency level and is undone by a second
    XOR. This keeps the join key a single integer, so Spark can use radix sort.
    """
    min_skewed_token = int(2 * math.log2(lines_per_task)) << _HASH_BITS
    salt = when(col("token") >= min_skewed_token, coalesce("line", lit(0))).otherwise(0)
    salted = postings.withColumn("token", col("token").bitwiseXOR(salt))
    is_candidate = (
        _passes_candidate_filters(threshold) & expr("ours.line != theirs.line")
    ) | (col("ours.token") >= min_skewed_token)
    return (
        salted.alias("ours")
        .join(
            salted.alias("theirs"),
            expr("ours.token = theirs.token") & is_candidate,
            "left_semi",
        )
        .withColumn("token", col("token").bitwiseXOR(salt))
    )


def _prefilter_lines(
    lines: DataFrame, required_lines: DataFrame, bitmap_bytes: int
) -> DataFrame:
    """Filter to `required_lines` with a bitmap to avoid shuffling the rest. The result may include false positives."""
    num_longs = bitmap_bytes // 8
    block_index = expr(f"shiftright(hash(line), 6) & {num_longs - 1}")
    mask = expr("shiftleft(1L, hash(line) & 63)")
    bitmap_blocks = required_lines.groupBy(block_index.alias("id")).agg(
        array(bit_or(mask)).alias("block")
    )
    return lines.filter(
        ~_table(bitmap_blocks, num_longs, expr("array(0L)"))[block_index]
        .bitwiseAND(mask)
        .eqNullSafe(0)
    )


def _suspects(lines: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the location and words of each line that has a candidate match, plus a wide bitmap for long lines."""
    long_line_flags = postings.groupBy("line").agg(
        (F.max("size") >= _WIDE_BITMAP_FROM).alias("is_long")
    )
    wide_bits = array(
        *(
            _parity_bitmap_part("hashes", part, _WIDE_BITMAP_LONGS)
            for part in range(_WIDE_BITMAP_LONGS)
        )
    )
    is_long = col("is_long")
    return (
        lines.join(long_line_flags.hint("shuffle_hash"), "line")
        .withColumn("hashes", when(is_long, array_distinct(_hash_words("words"))))
        .select(
            "line",
            struct(*_PLACE).alias("place"),
            "words",
            when(is_long, wide_bits).alias("wide_bits"),
        )
    )


def _salted_join(
    small_df: DataFrame,
    large_df: DataFrame,
    entry_col: str,
    join_keys: list[str],
    num_salts: Column,
) -> DataFrame:
    """Join on skewed keys by salting `large_df` on the line id in `entry_col` and replicating `small_df` per salt."""
    salted = large_df.withColumn("salt", pmod(F.hash(f"{entry_col}.line"), num_salts))
    return small_df.withColumn("salt", explode(sequence(lit(0), num_salts - 1))).join(
        salted, [*join_keys, "salt"]
    )


def _join_earliest_entries(entries: DataFrame, num_salts: Column) -> DataFrame:
    """Join each entry to the earliest entry with the same token."""
    earliest_entries = entries.groupBy("token").agg(F.min("ours").alias("theirs"))
    return _salted_join(earliest_entries, entries, "ours", ["token"], num_salts)


def _join_size_compatible_entries(
    probes: DataFrame, entries: DataFrame, num_salts: Column
) -> DataFrame:
    """Join each probe to entries with the same token, skipping size groups that cannot contain an earlier match."""
    sized_entries = entries.selectExpr("token", "ours.size", "ours AS theirs")
    group_bounds = F.max("theirs.reach").alias("reach"), F.min("theirs.place").alias(
        "first"
    )
    candidate_groups = _salted_join(
        sized_entries.groupBy("token", "size").agg(*group_bounds),
        probes,
        "ours",
        ["token"],
        num_salts,
    )
    candidate_groups = candidate_groups.filter(
        "size <= ours.reach AND ours.size <= reach AND first < ours.place"
    )
    return _salted_join(
        candidate_groups, sized_entries, "theirs", ["token", "size"], num_salts
    )


def _verified(pairs: DataFrame, suspects: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `ours.line` whose exact Jaccard similarity with an earlier `theirs` line meets the threshold."""
    candidates = pairs.filter(
        _passes_candidate_filters(threshold, wide=True)
        & (col("theirs.place") < col("ours.place"))
    )
    line_words = suspects.select("line", "words")
    word_set, other_word_set = (
        array_distinct(split(words_col, " ")) for words_col in ("words", "other_words")
    )
    word_set_pairs = (
        candidates.selectExpr("ours.line", "theirs.line AS other")
        .distinct()
        .join(line_words.toDF("other", "other_words"), "other")
        .join(line_words, "line")
        .select("line", word_set.alias("ours"), other_word_set.alias("theirs"))
    )
    overlap = F.size(array_intersect("ours", "theirs")).cast("long")
    total_size = (F.size("ours") + F.size("theirs")).cast("long")
    is_match = (
        overlap * (threshold.numerator + threshold.denominator)
        >= total_size * threshold.numerator
    )
    return (
        word_set_pairs.groupBy("line")
        .agg(bool_or(is_match).alias("is_match"))
        .filter("is_match")
        .select("line")
    )
