"""Reconciliation of dashboard responses against the rows that were sent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    to_json,
    transform,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def reconcile_receipts(receipts: DataFrame) -> DataFrame:
    """Count, per receipt, the sent rows that the dashboard confirmed with `"success": true`.

    A response confirms no rows if it is missing, is not a single complete JSON object or has no `addResults` array.
    Entries are parsed independently, so a malformed one does not affect the rest. Duplicate keys use the last value.
    """

    def is_confirmed(entry: Column) -> Column:
        return (
            to_json(
                from_json(entry, "success variant", _STRICT_JSON_OPTIONS)["success"]
            )
            == "true"
        )

    return (
        receipts.withColumn(
            "results", explode(array(_parse_add_results(col("response_json"))))
        )
        .select(
            "receipt_id",
            "target_table",
            "rows_sent",
            array_size("results").cast("bigint").alias("results_returned"),
            array_size(F.filter("results", is_confirmed))
            .cast("bigint")
            .alias("rows_committed"),
        )
        .distinct()
        .withColumn("rows_lost", col("rows_sent") - col("rows_committed"))
        .withColumn("is_complete", col("rows_lost") == 0)
    )


def _parse_add_results(response: Column) -> Column:
    """Return the `addResults` entries as strings, or an empty array if the response is not exactly one JSON object."""
    # String entries are returned unquoted. Replace their escaped quotes so they cannot be mistaken for objects.
    sanitised = regexp_replace(response, r'\\(?:["\\]|u0022)', r"\\/")
    # `from_json` ignores trailing content, so wrap the response in an array followed by a sentinel: its own hash,
    # which it cannot contain. The response is one complete value if the sentinel parses as the second element.
    sentinel = md5(response)
    wrapped = concat(lit("["), sanitised, lit(',{"seal":"'), sentinel, lit('"}]'))
    parsed = from_json(
        wrapped,
        "array<struct<addResults: array<string>, seal: string>>",
        _STRICT_JSON_OPTIONS,
    )
    results = transform(
        array(parsed),
        lambda pair: when(get(pair, 1).seal == sentinel, get(pair, 0).addResults),
    )
    return coalesce(results[0], array())
