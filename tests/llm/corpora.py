"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from tremorline import scratch
from tremorline.llm.byte_bpe import ByteBPE

Document = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "x",
    "Two words",
    "two  WORDS\n",
    "naïve café 日本語 🙂 İstanbul ΟΔΟΣ",
    "no\u00a0break\u2003here\x1cor\x85here",
    "nul\x00byte and \x01 control!\x01",
    "12345 ... ---",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    """Generate words with a skewed frequency distribution, as in real text."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random replacements, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = [
            f"e{rng.randrange(50)}"
        ] * rng.randint(0, 1)
    return words


def make_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def make_reference_encoder(vocabulary: ByteBPE) -> Callable[[str], list[int]]:
    """Build a tiktoken encoder with the same vocabulary, as an independent reference."""
    ranks = dict(vocabulary.ranks)
    encoding = tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plans of intermediate tables written inside the `with` block."""
    plans, original_write = [], scratch.write_measured

    def write_spy(df: DataFrame, *args: str, **metrics: object) -> dict:
        plans.append(get_executed_plan(df))
        return original_write(df, *args, **metrics)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(scratch, "write_measured", write_spy)
        yield plans


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(plan: str) -> bool:
    return bool(re.search("Python|Pandas|Arrow", plan))
