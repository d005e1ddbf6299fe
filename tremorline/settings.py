"""Run settings and their defaults."""

from dataclasses import dataclass, field
from datetime import UTC, datetime

# Lookback for each run mode, in 15-minute feed slots, shortest first.
RUN_MODES = {"hourly": 4, "daily": 96, "weekly": 669, "baseline": 35040}
DEFAULT_SLOTS = 1164
SLOTS_PER_BATCH = 200
RETENTION_DAYS = 365
ARTICLES_PER_COUNTRY = 5

# News domains treated as reputable unless a run supplies its own list.
DEFAULT_REPUTABLE_DOMAINS = (
    "apnews.com",
    "reuters.com",
    "bbc.com",
    "npr.org",
    "nytimes.com",
    "washingtonpost.com",
    "theguardian.com",
    "aljazeera.com",
    "dw.com",
)


@dataclass(frozen=True)
class RootCodeRange:
    """An inclusive range of event root codes (action types) to keep."""

    lowest: int
    highest: int

    def __post_init__(self) -> None:
        if self.lowest > self.highest:
            raise ValueError(
                f"root code range {self.lowest} to {self.highest} is empty"
            )


CONFLICT_CODES = RootCodeRange(10, 20)
SEVERE_VIOLENCE_CODES = RootCodeRange(18, 20)


@dataclass(frozen=True)
class RunSettings:
    """Ingestion and publishing settings for a single run.

    Attributes:
        slots: Number of most recent feed slots to read. Defaults to a year for a rebuild and
            about twelve days otherwise.
        root_codes: Range of event root codes to ingest into the log.
        rebuild: Recreate the log, summary and labels instead of merging into them.
        clock: Reference time for the article table's one-day lookback.
        retention_days: Delete events this many days older than the latest event. None keeps all.
        articles_per_country: Maximum number of articles listed per country.
        export_json: Also write the summary and the articles as JSON records for the dashboard.
    """

    slots: int | None = None
    root_codes: RootCodeRange = CONFLICT_CODES
    rebuild: bool = False
    clock: datetime = field(default_factory=lambda: datetime.now(UTC))
    retention_days: int | None = None
    articles_per_country: int = ARTICLES_PER_COUNTRY
    export_json: bool = False

    def __post_init__(self) -> None:
        for name in ("slots", "retention_days", "articles_per_country"):
            value = getattr(self, name)
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, got {value}")

    @property
    def run_size(self) -> int:
        """Number of feed slots to read: `slots` if set, otherwise the default for this type of run."""
        return self.slots or (RUN_MODES["baseline"] if self.rebuild else DEFAULT_SLOTS)
