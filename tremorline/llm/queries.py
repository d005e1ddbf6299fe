"""Predefined corpus queries: functions of (spark, data_dir) that apply one operator to a whole table.

Queries return hashes instead of texts and token ids, so results are small and easy to compare between runs.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from tremorline.llm.byte_bpe import ByteBPE
from tremorline.llm.chat import ChatTemplate, format_conversations
from tremorline.llm.corpus import is_held_out, read_corpus_table
from tremorline.llm.jaccard_join import link_near_duplicates
from tremorline.llm.language import LanguageModel
from tremorline.llm.line_dedup import remove_repeated_lines
from tremorline.llm.neighbours import VectorIndex
from tremorline.llm.packing import pack_pieces
from tremorline.llm.pieces import cut_into_pieces
from tremorline.llm.quality import ACCEPTED_SCORE, QualityModel
from tremorline.llm.substring_dedup import remove_repeated_passages
from tremorline.queries.definitions import ascii_lower_sql
from tremorline.scratch import ScratchSpace

BYTE_BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
QUERY_ID_STEP = 100

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def resolve_tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in `tokenizer_dir`, defaulting to the TOKENIZER_DIR environment variable."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of every embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    index = VectorIndex.build(vectors, ScratchSpace.until_exit(spark))
    return index.search(vectors.filter(col("vec_id") % QUERY_ID_STEP == 0))


def conversation_digests(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format conversations, then hash the turns parsed back from the output and the text covered by the loss mask."""
    parsed = format_conversations(turns, template).withColumn(
        "turns", template.parse(col("text"))
    )
    turn_texts = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    span_texts = template.texts_under(col("text"), col("loss_spans"))
    part = struct(
        "part",
        array_join(turn_texts, "").alias("turns"),
        array_join(span_texts, "").alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length("text")).alias("formatted_chars"),
        sort_array(collect_list(part)).alias("parts"),
    )
    loss_text = array_join("parts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines and return each document's total and removed line counts and text."""
    deduplicated = remove_repeated_lines(
        _read_document_texts(spark, data_dir), ScratchSpace.until_exit(spark)
    )
    return deduplicated.select("doc_id", "n_lines", "n_removed", "text")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word passages and return each document's word counts and a hash of the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, data_dir), ScratchSpace.until_exit(spark)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(_normalise_whitespace("text"), 256).alias("kept_sha256"),
    )


SUBSTRING_DEDUP_SQL = f"""
WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '{_WORD_PATTERN}') AS words FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 33)) AS start,
           unnest([array_to_string(words[i : i + 34], ' ') FOR i IN range(1, len(words) - 33)]) AS passage
    FROM texts
),
repeats AS (SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY passage) > 1),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    ANTI JOIN (SELECT doc_id, unnest(range(start, start + 35)) AS place FROM repeats) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using five-word shingles."""
    return link_near_duplicates(
        _read_document_texts(spark, data_dir), ScratchSpace.until_exit(spark)
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({ascii_lower_sql("coalesce(text, '')")}, '{_WORD_PATTERN}') AS words FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i : i + 4] FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM texts WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (SELECT * FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized AS a JOIN sized AS b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 80 * (a.n_shingles + b.n_shingles - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM texts UNION SELECT other, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id, n_shingles, min(origin) AS component_id FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels table, excluding the 25% holdout set."""
    return QualityModel.fit(
        docs,
        read_corpus_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out()),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the acceptance threshold."""
    docs = _read_document_texts(spark, data_dir)
    score = train_quality_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= ACCEPTED_SCORE).cast("int"))


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    tokenizer = ByteBPE.from_rank_file(
        resolve_tokenizer_file(BYTE_BPE_RANKS, tokenizer_dir)
    )
    encoded = _read_document_texts(spark, data_dir).select(
        "doc_id", tokenizer.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2(tokenizer.decode("ids"), 256).alias("decoded_sha256"),
    )


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position, with a checksum instead of its ids."""
    pieces = cut_into_pieces(
        docs,
        resolve_tokenizer_file(PACKING_TOKENIZER, tokenizer_dir),
        END_OF_DOCUMENT_ID,
        with_ids=False,
    )
    return pack_pieces(pieces, ScratchSpace.until_exit(docs.sparkSession))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(_read_document_texts(spark, data_dir), tokenizer_dir)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's nearest language and flag poor matches. Training excludes the 25% holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = LanguageModel.fit(docs.filter(~is_held_out()))
    predictions = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.identify().alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.nearest AS lang_pred",
        "found.score",
        "found.rejected",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _normalise_whitespace(text_column: str) -> Column:
    """Trim the text and collapse whitespace runs to one space. The regex skips runs that are already a single space."""
    return trim(
        regexp_replace(coalesce(text_column, lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    )
