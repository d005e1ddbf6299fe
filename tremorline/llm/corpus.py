"""Corpus table access and DataFrame helpers shared by several operators."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from tremorline.scratch import Checkpoint, ScratchSpace
from tremorline.session import configured
from tremorline.sources.tables import table_path

DOC_KEY_COLUMNS = ["doc", "tag"]
MAX_DOC_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table."""
    return spark.read.parquet(table_path(data_dir, name))


def is_held_out() -> Column:
    """Check whether doc_id is in the fixed 25% holdout set excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and malformed UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def wrap_with_doc_key(docs: DataFrame) -> DataFrame:
    """Return `DOC_KEY_COLUMNS`, `text` and the original columns, nested in a `row` struct to avoid name collisions.

    The key is non-null and sorts like doc_id with nulls last. `tag` distinguishes different texts with the same id.
    """
    return docs.select(
        coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID)).alias("doc"),
        F.hash("doc_id", "text").alias("tag"),
        "text",
        struct("*").alias("row"),
    )


def unwrap_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Reverse `wrap_with_doc_key`, adding `columns` or replacing existing columns of the same name."""
    row = col("row")
    for name, column in columns.items():
        row = row.withField(name, column)
    return docs.select(row.alias("row")).select("row.*")


def checkpoint_step(
    scratch: ScratchSpace, df: DataFrame, **metrics: Column
) -> Checkpoint:
    """Checkpoint a step's result to shared storage and clean up its shuffle files, which are no longer needed."""
    with configured(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return scratch.keep(df, **metrics)


def bounded_sample(df: DataFrame, key: str, max_rows: int, row_count: int) -> DataFrame:
    """Sample at most `max_rows` of `row_count` rows by hashing `key`, so the result is independent of partitioning."""
    hash_bucket = pmod(xxhash64(key), lit(max(row_count, 1)))
    return (
        df.filter(hash_bucket < max_rows)
        .orderBy(hash_bucket, *df.columns)
        .limit(max_rows)
    )


def to_exact_threshold(similarity: float) -> Fraction:
    """Convert a similarity threshold to a fraction, so pairs exactly at the threshold are not lost to rounding."""
    if not 0 < similarity <= 1:
        raise ValueError(
            f"the similarity must be above 0 and at most 1, not {similarity}"
        )
    return Fraction(similarity).limit_denominator(10_000)


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap a set of this size needs with another set to reach the Jaccard threshold."""
    return ceil(size.cast("long") * threshold.numerator / threshold.denominator).cast(
        "int"
    )


def max_candidate_size(size: Column, remaining: Column, threshold: Fraction) -> Column:
    """Return the largest set size that can reach the Jaccard threshold with only `remaining` shared elements."""
    total = (
        remaining.cast("long")
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    )
    return (floor(total) - size).cast("int")
