"""Build packed training sequences from raw documents: filter, deduplicate at three granularities, and pack.

Each stage is a function of (spark, docs, sf_dir). All but the last return the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, length, lit, struct, when

from tremorline.llm.corpus import read_corpus_table, checkpoint_step
from tremorline.llm.jaccard_join import drop_near_duplicates
from tremorline.llm.line_dedup import remove_repeated_lines
from tremorline.llm.queries import pack_documents, train_quality_model
from tremorline.llm.substring_dedup import remove_repeated_passages
from tremorline.scratch import ScratchSpace


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the `labels` table in `sf_dir`."""
    return train_quality_model(docs, sf_dir).keep_accepted(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines, and drop documents that lose all their words."""
    return _restore_with_cleaned_text(
        remove_repeated_lines(_wrap_original_row(docs), ScratchSpace.until_exit(spark))
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates."""
    return drop_near_duplicates(docs, ScratchSpace.until_exit(spark))


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages, and drop documents that lose all their words."""
    return _restore_with_cleaned_text(
        remove_repeated_passages(
            _wrap_original_row(docs), ScratchSpace.until_exit(spark)
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4096-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("substring_dedup", dedup_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the `documents` table, checkpointing each output to shared storage for the next stage.

    Nulls, duplicate rows and extra columns are handled as documented by each operator. Documents that contain
    no words to begin with pass through the deduplication stages unchanged. An empty table produces no rows.
    """
    scratch = ScratchSpace.until_exit(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        previous_checkpoint = checkpoint
        checkpoint = checkpoint_step(scratch, stage(spark, docs, sf_dir))
        if previous_checkpoint:
            scratch.discard(previous_checkpoint)
        docs = checkpoint.rows
    return docs


def _wrap_original_row(docs: DataFrame) -> DataFrame:
    """Nest the original row in a struct so that columns added by an operator cannot overwrite its columns."""
    original = struct("*").withField("text", lit(None).cast("string"))
    return docs.select("doc_id", "text", original.alias("original"))


def _restore_with_cleaned_text(cleaned_df: DataFrame) -> DataFrame:
    """Restore the original rows with cleaned text and updated `n_chars`, dropping those that lost all their words."""
    is_changed = col("n_removed") > 0
    row = col("original").withField("text", col("text"))
    if "n_chars" in cleaned_df.schema["original"].dataType.names:
        row = row.withField(
            "n_chars",
            when(is_changed, length("text")).otherwise(col("original.n_chars")),
        )
    # Drop rows with explode: a filter would be pushed down below the cleaning step, computing it twice.
    row_array_or_null = when(~is_changed | col("text").rlike(r"[^ \t-\r]"), array(row))
    return cleaned_df.select(explode(row_array_or_null).alias("row")).select("row.*")
