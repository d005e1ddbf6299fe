"""URL matching against an allowlist of trusted domains.

A URL is reputable if it contains a listed domain as a substring, ignoring ASCII case. This also matches look-alike
hosts and query strings; `tremorline.operators.outlets.classify_domain_matches` identifies those cases.
"""

from collections.abc import Iterable
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    transform,
    xxhash64,
)

from tremorline.functions.urls import ascii_lower, contains_any_domain
from tremorline.operators.joins import MAX_BROADCAST_KEYS
from tremorline.schemas import REPUTABLE_DOMAINS_SCHEMA
from tremorline.settings import DEFAULT_REPUTABLE_DOMAINS

MAX_INLINE_DOMAINS = 500


class TrustedDomains:
    """Matches `source_url` against a table of `domain_name` values.

    A list of up to `MAX_INLINE_DOMAINS` is inlined in the query as a single pattern. A longer list stays a table
    and is joined to the URLs by substring.
    """

    def __init__(self, domains: DataFrame):
        self._table = domains.filter(col("domain_name") != "").select(
            ascii_lower("domain_name").alias("domain_name")
        )
        head_rows = self._table.take(MAX_INLINE_DOMAINS + 1)
        self._inline = (
            sorted({name for (name,) in head_rows})
            if len(head_rows) <= MAX_INLINE_DOMAINS
            else None
        )

    @classmethod
    def of(
        cls, spark: SparkSession, names: Iterable[str] = DEFAULT_REPUTABLE_DOMAINS
    ) -> Self:
        """Create an instance from a list of domain names."""
        return cls(
            spark.createDataFrame(
                pa.table({"domain_name": pa.array(names, pa.string())}),
                REPUTABLE_DOMAINS_SCHEMA,
            )
        )

    def flag(self, rows: DataFrame) -> DataFrame:
        """Add `is_reputable` as 1 or 0. A null URL is not reputable."""
        if self._inline is not None:
            return rows.withColumn(
                "is_reputable",
                contains_any_domain(col("source_url"), self._inline).cast("int"),
            )
        reputable_urls = (
            self._joined(rows)
            .select("source_url", lit(1).alias("is_reputable"))
            .distinct()
        )
        flagged_df = rows.join(reputable_urls, "source_url", "left")
        return flagged_df.select(
            *rows.columns, coalesce("is_reputable", lit(0)).alias("is_reputable")
        )

    def matches(self, rows: DataFrame) -> DataFrame:
        """Return each row once per lowercased `domain_name` that its URL contains."""
        if self._inline is None:
            return self._joined(rows)
        return (
            rows.filter(contains_any_domain(col("source_url"), self._inline))
            .withColumn("folded_url", ascii_lower("source_url"))
            .withColumn("domain_name", explode(lit(self._inline).cast("array<string>")))
            .filter(col("folded_url").contains(col("domain_name")))
            .drop("folded_url")
        )

    def _joined(self, rows: DataFrame) -> DataFrame:
        """Find substring matches by joining URL n-grams to domain prefixes, where n is the shortest domain's length.

        N-grams that match no prefix, such as the "https:" in nearly every URL, are filtered out before the shuffle.
        The filter uses hash buckets, so it is small enough to broadcast for a list of any length.
        """
        (prefix_len,) = self._table.agg(F.min(length("domain_name"))).first()
        domains = self._table.distinct().withColumn(
            "opening", substring("domain_name", 1, prefix_len)
        )
        url = col("folded_url")
        bucket = pmod(xxhash64("opening"), lit(MAX_BROADCAST_KEYS))
        used_buckets = broadcast(domains.select(bucket.alias("used_bucket")).distinct())
        ngrams = transform(
            sequence(lit(1), length(url) - prefix_len + 1),
            lambda pos: substring(url, pos, prefix_len),
        )
        return (
            rows.filter(length("source_url") >= prefix_len)
            .withColumn("folded_url", ascii_lower("source_url"))
            .withColumn("opening", explode(array_distinct(ngrams)))
            .join(used_buckets, bucket == col("used_bucket"), "left_semi")
            .join(domains, "opening")
            .filter(url.contains(col("domain_name")))
            .select(*rows.columns, "domain_name")
        )
