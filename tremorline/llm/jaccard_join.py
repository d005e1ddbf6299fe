"""An exact Jaccard self-join of documents over word shingles, implemented as a blocked sparse matrix product.

If A is the document-shingle incidence matrix, A @ A.T holds the overlap of every pair. Two documents are linked if
they meet the similarity threshold. Only the parts of the product that can contain a link are computed:

1. A document's size bounds how many shingles can be unique to it while still allowing a link. One column block, a
   third of the shingles, is enough to find most documents that exceed this bound. They are pruned from the matrix.
2. Identical rows are deduplicated into one row with a copy count, and columns with a single entry are dropped.
3. Similar rows are bucketed by anchor shingle and partitioned into blocks of bounded size, and each block is
   multiplied by itself. A bucket's most representative row, its leader, is replicated to all of the bucket's blocks.
4. Rows connected to their leader form one group, so their blocks are never multiplied by each other. The cost of a
   bucket of near-duplicates is therefore linear in its size.
5. The remaining blocks are multiplied after prefix and length filtering: rows must share one of their rarest shingles
   and have compatible sizes. Every linked pair passes these filters, while common boilerplate alone does not.

Each product is reduced within its task to one label per row. Pairs are never emitted.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from tremorline.llm.arrays import (
    in_slices,
    list_column,
    lengths_to_offsets,
    offsets_to_row_indices,
    to_ragged_array,
    concat_ranges,
    value_counts_per_row,
    slice_by_bytes,
    struct_column,
)
from tremorline.llm.corpus import (
    DOC_KEY_COLUMNS,
    to_exact_threshold,
    wrap_with_doc_key,
    max_candidate_size,
    min_overlap,
    checkpoint_step,
)
from tremorline.llm.hashing import WordSpans, mix64, hash_windows
from tremorline.llm.sparse_product import overlap_counts
from tremorline.operators.components import (
    connected_components,
    compute_component_labels,
    with_component,
)
from tremorline.operators.joins import look_up
from tremorline.scratch import Checkpoint, ScratchSpace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Target number of rows per block. Blocks have fewer rows if the rows average over _ENTRIES_PER_ROW shingles.
BLOCK_ROWS = 512

_ENTRIES_PER_ROW = 1024
_COLUMN_BLOCKS = 3
# Each row is a leader candidate for this many anchor shingles, so an edit to one does not split its near-duplicates.
_NUM_ANCHORS = 4
_SET_HASH_COLUMNS = ["set_high", "set_low"]

# These lookup tables grow with the corpus, so broadcast little more than their hot keys.
_look_up = partial(look_up, max_bytes=2**20)


def link_near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
    block_rows: int = BLOCK_ROWS,
    count_links: bool = False,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the lowest id in its connected component.

    Text is split on ASCII whitespace, with A to Z lowercased. Each document is represented by its set of distinct
    shingles, compared by 64-bit hash; a document shorter than one shingle becomes a single shingle. Two documents are
    linked if the Jaccard similarity of their sets is at least `similarity`.

    Null texts and texts without words are never linked. Neither are rows without a doc_id, which get a null component.
    Rows with duplicate doc_ids are compared as usual. Other columns are ignored, and empty input gives empty output.

    Args:
        count_links: Add `n_links`, the number of documents linked to each document. Components are unchanged, but
            all blocks of a near-duplicate bucket must then be multiplied, which is quadratic in the bucket size.
    """
    return _find_duplicate_components(
        docs, scratch, shingle_words, similarity, block_rows, count_links
    ).drop(*DOC_KEY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int = SHINGLE_WORDS,
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Keep the row with the lowest doc_id in each `link_near_duplicates` component, plus rows without an id.

    Rows are returned unchanged. Rows with the same id and text are deduplicated to one.
    """
    components = _find_duplicate_components(
        docs, scratch, shingle_words, similarity, BLOCK_ROWS, count_links=False
    )
    duplicates = components.filter(col("component_id") != col("doc_id"))
    return (
        wrap_with_doc_key(docs)
        .drop("text")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(duplicates, DOC_KEY_COLUMNS, "left_anti")
        .select("row.*")
    )


def _find_duplicate_components(
    docs: DataFrame,
    scratch: ScratchSpace,
    shingle_words: int,
    similarity: float,
    block_rows: int,
    count_links: bool,
) -> DataFrame:
    keyed_docs = wrap_with_doc_key(docs).select(*DOC_KEY_COLUMNS, "row.doc_id", "text")
    threshold = to_exact_threshold(similarity)
    with ScratchSpace(docs.sparkSession) as temp_scratch:
        unmatchable_docs = checkpoint_step(
            temp_scratch, _find_unmatchable_docs(keyed_docs, shingle_words, threshold)
        )
        shingle_sets = checkpoint_step(
            temp_scratch,
            _build_shingle_sets(
                keyed_docs.join(unmatchable_docs.rows, DOC_KEY_COLUMNS, "left"),
                shingle_words,
            ),
        ).rows
        candidates = shingle_sets.filter(col("set_high").isNotNull())
        distinct_sets = checkpoint_step(
            temp_scratch, _deduplicate_shingle_sets(candidates)
        ).rows

        incidence = checkpoint_step(
            temp_scratch,
            _filter_shared_shingles(distinct_sets, threshold, temp_scratch),
        ).rows
        matrix = _ShingleMatrix(incidence, threshold, block_rows, temp_scratch)
        groups = matrix.ungrouped() if count_links else matrix.multiply_own_blocks()
        set_components = _assign_set_components(
            distinct_sets, groups, matrix.multiply_other_blocks(groups), temp_scratch
        )

        singletons = shingle_sets.filter(col("set_high").isNull())
        singletons = singletons.withColumns(
            {"component_id": col("doc_id").cast("long"), "n_links": lit(0).cast("long")}
        )
        columns = [
            *DOC_KEY_COLUMNS,
            "doc_id",
            col("size").alias("n_shingles"),
            "component_id",
            *["n_links"] * count_links,
        ]
        labelled = _look_up(
            candidates.drop("shingles"), set_components, _SET_HASH_COLUMNS, "copies"
        )
        return checkpoint_step(
            scratch, labelled.select(columns).union(singletons.select(columns))
        ).rows


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of each text, including duplicates, and the per-text offsets."""
    words = WordSpans.of(pc.ascii_lower(texts))
    widths = np.clip(words.counts, 1, shingle_words)
    counts = words.counts - widths + 1
    starts = concat_ranges(words.offsets[:-1], counts)
    return hash_windows(
        words.hashes(), starts, np.repeat(widths, counts)
    ), lengths_to_offsets(counts)


def _find_unmatchable_docs(
    docs: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Find documents with too many unshared shingles to meet the threshold, using only the first column block."""

    def explode_first_block(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (
                batch[row_slice] for row_slice in slice_by_bytes(batch["text"])
            ):
                shingles, _, offsets = value_counts_per_row(
                    *_hash_shingles(chunk["text"], shingle_words)
                )
                in_block = np.flatnonzero(
                    shingles.view(np.uint64) < 2**64 // _COLUMN_BLOCKS
                )
                doc_sizes = chunk.select(DOC_KEY_COLUMNS).append_column(
                    "size", pa.array(np.diff(offsets), pa.int32())
                )
                yield doc_sizes.take(
                    offsets_to_row_indices(offsets)[in_block]
                ).append_column("shingle", pa.array(shingles[in_block]))

    return (
        docs.select(*DOC_KEY_COLUMNS, "text")
        .mapInArrow(explode_first_block, "doc long, tag int, size int, shingle long")
        .groupBy("shingle")
        .agg(
            count("*").alias("entries"),
            *(F.min(column).alias(column) for column in (*DOC_KEY_COLUMNS, "size"))
        )
        .filter("entries = 1")
        .groupBy(*DOC_KEY_COLUMNS, "size")
        .count()
        .filter(col("size") - col("count") < min_overlap(col("size"), threshold))
        .select(*DOC_KEY_COLUMNS, lit(True).alias("is_loner"))
    )


def _build_shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each document's shingle set `size`, plus the `shingles` and a 128-bit set hash for link candidates."""

    def compute_sets(texts: pa.Array, is_candidate: pa.Array) -> pa.Array:
        shingles, _, offsets = value_counts_per_row(
            *_hash_shingles(texts, shingle_words)
        )
        sizes = np.diff(offsets)
        counts = sizes * is_candidate.to_numpy(zero_copy_only=False)
        shingles, offsets = shingles[
            concat_ranges(offsets[:-1], counts)
        ], lengths_to_offsets(counts)
        rehashed = mix64(shingles.view(np.uint64)).view(np.int64)
        high, low = (
            pa.array(np.diff(lengths_to_offsets(hashes)[offsets]), mask=counts == 0)
            for hashes in (shingles, rehashed)
        )
        return struct_column(
            size=sizes,
            set_high=high,
            set_low=low,
            shingles=list_column(shingles, offsets),
        )

    @arrow_udf("size long, set_high long, set_low long, shingles array<long>")
    def shingle_set_udf(texts: pa.Array, is_candidate: pa.Array) -> pa.Array:
        return in_slices(compute_sets, texts, is_candidate)

    is_candidate = col("is_loner").isNull() & col("doc_id").isNotNull()
    return docs.withColumn("set", shingle_set_udf("text", is_candidate)).select(
        *DOC_KEY_COLUMNS, "doc_id", "set.*"
    )


def _deduplicate_shingle_sets(candidates: DataFrame) -> DataFrame:
    set_aggs = [first(column).alias(column) for column in ("size", "shingles")]
    distinct_sets = candidates.groupBy(*_SET_HASH_COLUMNS).agg(
        F.min("doc").alias("first_doc"), count("*").alias("copies"), *set_aggs
    )
    return distinct_sets.withColumn("row", monotonically_increasing_id())


def _filter_shared_shingles(
    shingle_sets: DataFrame, threshold: Fraction, scratch: ScratchSpace
) -> DataFrame:
    """Keep only shared `shingles`, sorted rarest first, and drop rows with too few to meet the threshold.

    A row's `anchors` are the lowest hashes among its shingles of near-median frequency. This excludes both
    document-specific edits and boilerplate, so almost all near-duplicates of a text have the same first anchor.
    """
    entries = shingle_sets.select("row", explode("shingles").alias("shingle"))
    frequencies = checkpoint_step(
        scratch, entries.groupBy("shingle").count().filter("count > 1")
    )
    sorted_by_frequency = sort_array(collect_list(struct("count", "shingle")))
    shared_shingles = (
        _look_up(entries, frequencies, ["shingle"], "count")
        .groupBy("row")
        .agg(sorted_by_frequency.alias("shared"))
    )
    median = expr("shared[int(size(shared) / 2)].count")
    return (
        shingle_sets.join(shared_shingles, "row")
        .filter(F.size("shared") >= min_overlap(col("size"), threshold))
        .withColumn(
            "typical",
            F.filter(
                "shared", lambda entry: entry["count"].between(median / 2, median * 2)
            ),
        )
        .select(
            "row",
            "copies",
            "size",
            col("shared.shingle").alias("shingles"),
            greatest(F.size("shared") / _ENTRIES_PER_ROW, lit(1)).alias("weight"),
            F.slice(sort_array("typical.shingle"), 1, _NUM_ANCHORS).alias("anchors"),
            (2 * F.size("typical") - col("size")).alias("typicality"),
        )
    )


@dataclass(frozen=True)
class _ShingleMatrix:
    """Blocked matrix products over the output of `_filter_shared_shingles`.

    Between products, each row has a `group` and a `label`. Rows share a label only if they are in the same connected
    component. A group has `is_open` set if it may still contain a link between two different labels.
    """

    rows: DataFrame
    threshold: Fraction
    block_rows: int
    work: ScratchSpace

    def ungrouped(self) -> DataFrame:
        """Return initial labels and groups without multiplying any blocks."""
        return self.rows.selectExpr(
            "row", "row AS label", "anchors[0] AS group", "true AS is_open"
        )

    def multiply_own_blocks(self) -> DataFrame:
        """Assign labels and groups by multiplying each block by itself and by its bucket's leader."""
        buckets = checkpoint_step(
            self.work,
            self.rows.select(
                "row",
                "weight",
                "typicality",
                posexplode("anchors").alias("position", "anchor"),
            )
            .groupBy("anchor")
            .agg(
                expr("max(struct(typicality, row)).row AS leader"),
                self._blocks("if(position = 0, weight, 0)"),
            )
            .filter("blocks > 0"),
        )
        members = _look_up(
            self.rows.withColumn("anchor", col("anchors")[0]),
            buckets,
            ["anchor"],
            "blocks",
        )
        members = members.selectExpr(
            "*", "pmod(xxhash64(row), blocks) AS block", "false AS is_guest"
        )
        leader_replicas = self.rows.join(buckets.rows, col("row") == col("leader"))
        leader_replicas = leader_replicas.selectExpr(
            "*", "explode(sequence(0, blocks - 1)) AS block", "true AS is_guest"
        )
        tiles = members.unionByName(leader_replicas).groupBy("anchor", "block")
        return self._reduce(
            tiles, _group_block, "row long, label long, group long, is_open boolean"
        )

    def multiply_other_blocks(self, groups: DataFrame) -> DataFrame:
        """Return each linked row's `label`, lowest reachable label (`reaches`) and link count (`links`) per tile."""
        candidates = checkpoint_step(self.work, self._visits(groups)).rows
        block_counts = candidates.groupBy("group", "other").agg(self._blocks("weight"))
        grid_shapes = checkpoint_step(
            self.work,
            block_counts.join(
                block_counts.toDF("other", "group", "other_blocks"), ["group", "other"]
            ),
        )
        tiles = (
            _look_up(candidates, grid_shapes, ["group", "other"], "blocks")
            .join(self.rows, "row")
            .selectExpr("*", "xxhash64(group, pmod(xxhash64(row), blocks)) AS block")
            .selectExpr(
                "*",
                "explode(transform(sequence(0, other_blocks - 1), n -> xxhash64(other, n))) AS host",
            )
            .selectExpr(
                "row",
                "label",
                "copies",
                "size",
                "shingles",
                "block",
                "sort_array(array(block, host)) AS tile",
            )
            .groupBy("tile")
        )
        return self._reduce(
            tiles, _link_blocks, "row long, label long, reaches long, links long"
        )

    def _reduce(
        self,
        tiles: GroupedData,
        multiply: Callable[[pa.Table, Fraction], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self.threshold
        return checkpoint_step(
            self.work,
            tiles.applyInArrow(lambda tile: multiply(tile, threshold), schema),
        ).rows

    def _blocks(self, weight_expr: str) -> Column:
        return ceil(F.sum(expr(weight_expr)) / self.block_rows).alias("blocks")

    def _visits(self, groups: DataFrame) -> DataFrame:
        """Pair each row with every group (`other`) that may contain a match, including its own group if open."""
        size = col("size")
        shared_count = col("shared")
        prefix = F.slice(
            "shingles", 1, shared_count - min_overlap(size, self.threshold) + 1
        )
        postings = (
            self.rows.withColumn("shared", F.size("shingles"))
            .select("row", "weight", size, shared_count, prefix.alias("prefix"))
            .join(groups, "row")
            .select("*", posexplode("prefix").alias("position", "shingle"))
            .withColumn(
                "reach",
                max_candidate_size(
                    size, shared_count - col("position"), self.threshold
                ),
            )
        )
        posting_stats = postings.groupBy("shingle", "group", "is_open").agg(
            F.min(size).alias("size"),
            F.max("reach").alias("reach"),
            count("*").alias("entries"),
        )
        group_pairs = (
            posting_stats.alias("a")
            .join(posting_stats.alias("b"), "shingle")
            .filter(
                "a.size <= b.reach AND b.size <= a.reach AND (a.group != b.group OR a.is_open AND a.entries > 1)"
            )
            .selectExpr(
                "shingle",
                "a.group",
                "b.group AS other",
                "b.size AS other_size",
                "b.reach AS other_reach",
            )
        )
        return (
            postings.join(group_pairs, ["shingle", "group"])
            .filter("size <= other_reach AND other_size <= reach")
            .select("row", "label", "weight", "group", "other")
            .distinct()
        )


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Multiply two subsets of a tile's rows and return the index pairs that meet the threshold as a 2 x E array."""
    shingles = tile["shingles"].combine_chunks()
    sizes = tile["size"].to_numpy()
    overlaps = overlap_counts(
        *to_ragged_array(shingles.take(left)), *to_ragged_array(shingles.take(right))
    )
    min_scaled_overlaps = (sizes[left, None] + sizes[right]) * threshold.numerator
    left_matches, right_matches = np.nonzero(
        overlaps * (threshold.numerator + threshold.denominator) >= min_scaled_overlaps
    )
    return np.array([left[left_matches], right[right_matches]])


def _group_block(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Assign the leader's row id as the label and group of rows connected to it. Group the rest by anchor."""
    row_ids, anchors, block_counts, is_replica = map(
        np.asarray, tile.select(["row", "anchor", "blocks", "is_guest"])
    )
    all_indices = np.arange(len(tile))
    leader_index = is_replica.argmax()
    roots = compute_component_labels(
        _find_similar_pairs(tile, all_indices, all_indices, threshold), len(tile)
    )
    in_leader_component = roots == roots[leader_index]
    labels, groups = (
        np.where(in_leader_component, row_ids[leader_index], fallback)
        for fallback in (row_ids[roots], anchors)
    )
    is_open = ~in_leader_component & (block_counts > 1)
    return pa.table(
        {"row": row_ids, "label": labels, "group": groups, "is_open": is_open}
    ).filter(~is_replica)


def _link_blocks(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Multiply the two blocks of a tile, or its only block by itself."""
    tile = tile.sort_by("label")
    row_ids, labels, copies, block_ids = map(
        np.asarray, tile.select(["row", "label", "copies", "block"])
    )
    edges = _find_similar_pairs(
        tile,
        np.flatnonzero(block_ids == block_ids.min()),
        np.flatnonzero(block_ids == block_ids.max()),
        threshold,
    )
    if block_ids.min() == block_ids.max():
        edges = edges[:, edges[0] < edges[1]]
    link_counts = np.bincount(
        edges.ravel(), copies[edges[::-1].ravel()], len(tile)
    ).astype(np.int64)
    root_labels = labels[compute_component_labels(edges, len(tile))]
    return pa.table(
        {"row": row_ids, "label": labels, "reaches": root_labels, "links": link_counts}
    ).filter(link_counts > 0)


def _assign_set_components(
    shingle_sets: DataFrame, groups: DataFrame, links: DataFrame, scratch: ScratchSpace
) -> Checkpoint:
    """Compute each distinct set's component and link count. The graph has one node per label, not per row."""
    link_counts = links.groupBy("row").agg(F.sum("links").alias("links"))
    joined = (
        shingle_sets.drop("shingles")
        .join(groups.select("row", "label"), "row", "left")
        .join(link_counts, "row", "left")
    )
    labelled = checkpoint_step(
        scratch, joined.withColumn("label", coalesce("label", "row"))
    ).rows
    label_stats = labelled.groupBy("label").agg(
        F.min("first_doc").alias("lowest"), count("*").alias("count")
    )
    # A label is a row id, and that row may itself have been assigned to another leader.
    leader_edges = labelled.join(
        label_stats.select(col("label").alias("row")), "row", "left_semi"
    ).select("row", "label")
    components = connected_components(
        links.select("label", "reaches").union(leader_edges), scratch
    )
    label_components = with_component(label_stats, "label", components)
    component_ids = label_components.groupBy("component").agg(
        F.min("lowest").alias("component_id")
    )
    set_components = _look_up(
        labelled,
        checkpoint_step(scratch, label_components.join(component_ids, "component")),
        ["label"],
        "count",
    )
    return checkpoint_step(
        scratch,
        set_components.selectExpr(
            *_SET_HASH_COLUMNS,
            "copies",
            "component_id",
            "copies - 1 + coalesce(links, 0) AS n_links"
        ),
    )
