"""Host extraction and domain matching for article URLs."""

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, regexp_extract


def ascii_lower(column_name: str) -> Column:
    """Lowercase ASCII letters only. Unicode case folding would map the Kelvin sign to "k"."""
    lower_expr = f"translate({column_name}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    # `translate` is slow, and most values are already lowercase.
    return expr(f"if({column_name} RLIKE '[A-Z]', {lower_expr}, {column_name})")


def extract_host(url: Column | str) -> Column:
    """Extract the host, preserving case and stripping the port and one leading "www.". Return "" if there is none."""
    return regexp_extract(url, r"://(?i:www\.)?+([^/?#:]*+)", 1)


def contains_any_domain(url: Column, domains: Sequence[str]) -> Column:
    """Check whether a URL contains any of the domains as a substring, ignoring ASCII case. Never returns null.

    The regex matches a domain's first dot and then uses a lookbehind, so the alternatives are only
    tried at the dots in a URL rather than at every character.
    """
    parts = [domain.partition(".") for domain in domains]
    dotted_patterns = [
        rf"(?<={re.escape(head)}\.){re.escape(tail)}"
        for head, dot, tail in parts
        if dot
    ]
    alternatives = [re.escape(head) for head, dot, _ in parts if not dot]
    if dotted_patterns:
        alternatives.append(rf"\.(?:{'|'.join(dotted_patterns)})")
    if not alternatives:
        return lit(False)
    return url.isNotNull() & url.rlike("(?i)" + "|".join(alternatives))
