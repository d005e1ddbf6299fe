"""Render conversations as training text that is verified to parse back to the same turns.

    conversation = turn*
    turn         = opening role separator text closing

A rendered role or text may contain anything except a control string. Each turn is rendered verbatim, parsed, and
compared with its source. If the round trip fails, the next escaping level is tried, so ordinary text, including
backslashes, is left unchanged. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from tremorline.llm.corpus import MAX_DOC_ID, sanitise_text

TURNS_PER_PART = 1024
_ESCAPE = "\\"


def _escape_regex(text: str) -> str:
    """Escape text for literal matching in a Java regex, including inside a character class."""
    return "".join(rf"\x{{{ord(character):x}}}" for character in text)


@dataclass(frozen=True)
class _FieldGrammar:
    """Grammar for a role or text field, which extends up to the next control string.

    A control string is escaped by inserting a backslash after its first character, so even a tokenizer that
    searches for the literal string cannot match it.
    """

    controls: tuple[str, ...]

    @property
    def _any_control(self) -> str:
        return "|".join(map(_escape_regex, self.controls))

    @property
    def pattern(self) -> str:
        """Regex that captures the field. Possessive quantifiers avoid backtracking and stack growth on long fields."""
        first_chars = _escape_regex("".join(control[0] for control in self.controls))
        return f"((?:[^{first_chars}]++|(?!{self._any_control})[{first_chars}])*+)"

    def spellings(self, value: Column) -> list[Column]:
        """Return the value at each escaping level: verbatim, control strings escaped, and backslashes escaped too."""

        def escape_controls(text: Column) -> Column:
            return regexp_replace(text, f"(?s)(?={self._any_control})(.)", r"$1\\")

        return [
            value,
            escape_controls(value),
            escape_controls(replace(value, lit(_ESCAPE), lit(2 * _ESCAPE))),
        ]

    def unescape(self, escaped: Column) -> Column:
        escapable = _escape_regex(
            _ESCAPE + "".join(control[1] for control in self.controls)
        )
        return regexp_replace(escaped, f"{_escape_regex(_ESCAPE)}([{escapable}])", "$1")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for a turn. The control strings are `opening` and `closing` with surrounding whitespace stripped.

    Raises:
        ValueError: A delimiter is too short to escape, contains a backslash, or could complete a partial control
            string at the end of a role or text.
    """

    opening: str = "### "
    separator: str = ": "
    closing: str = "</turn>\n"

    def __post_init__(self) -> None:
        for field, delimiter in (
            (self._role, self.separator),
            (self._text, self.closing),
        ):
            for control in field.controls:
                suffixes = (control[start:] for start in range(1, len(control)))
                overlaps = any(
                    suffix.startswith(delimiter) or delimiter.startswith(suffix)
                    for suffix in suffixes
                )
                if len(control) < 2 or _ESCAPE in control or overlaps:
                    raise ValueError(f"{control!r} cannot be escaped unambiguously")

    @property
    def _text(self) -> _FieldGrammar:
        return _FieldGrammar((self.opening.strip(), self.closing.strip()))

    @property
    def _role(self) -> _FieldGrammar:
        return _FieldGrammar((*self._text.controls, self.separator))

    def parse(self, rendered: Column) -> Column:
        """Parse rendered text into an array of unescaped (role, text) structs, stopping at the first malformed turn."""
        opening, separator, closing = map(
            _escape_regex, (self.opening, self.separator, self.closing)
        )
        turn_pattern = lit(
            rf"\G{opening}{self._role.pattern}{separator}{self._text.pattern}{closing}"
        )
        return zip_with(
            regexp_extract_all(rendered, turn_pattern, 1),
            regexp_extract_all(rendered, turn_pattern, 2),
            lambda role, text: _turn_struct(
                self._role.unescape(role), self._text.unescape(text)
            ),
        )

    def texts_under(self, rendered: Column, spans: Column) -> Column:
        """Extract and unescape the text covered by each loss mask span."""
        return transform(
            spans,
            lambda span: self._text.unescape(
                rendered.substr(span.start + 1, span.length)
            ),
        )

    def header(self, turn: Column) -> Column:
        return concat(lit(self.opening), turn["role"], lit(self.separator))

    def render(self, turn: Column) -> Column:
        return concat(self.header(turn), turn["text"], lit(self.closing))

    def escape(self, role: Column, text: Column) -> Column:
        """Return (role, text) at the lowest escaping level that round-trips through `render` and `parse`."""
        candidates = [
            _turn_struct(*fields)
            for fields in zip(self._role.spellings(role), self._text.spellings(text))
        ]
        verified = [
            when(self.parse(self.render(turn)) == array(_turn_struct(role, text)), turn)
            for turn in candidates
        ]
        return coalesce(
            *verified, raise_error("a turn does not survive the round trip")
        )


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: tuple[str, ...] = ("assistant",),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render rows of (conv_id, turn, role, text) as rows of (conv_id, part, n_turns, text, loss_spans).

    A conversation produces one row per `turns_per_part` turn numbers, so a very long one is spread across tasks.
    Concatenating its parts in order gives the full text. `loss_spans` holds the zero-based (start, length), in code
    points, of each text in that part whose role is in `loss_roles`, excluding delimiters.

    Turns are ordered by number (nulls last), then by role and text. Duplicate rows are kept as separate turns. A null
    role or text is treated as empty, and rows with a null conv_id form one conversation. Other columns are ignored,
    and empty input produces empty output.
    """
    position = coalesce(col("turn").cast("long"), lit(MAX_DOC_ID))
    source_df = turns.select(
        "conv_id",
        position.alias("position"),
        *(sanitise_text(c).alias(c) for c in ("role", "text")),
    )
    parts_df = source_df.withColumn("part", floor(col("position") / turns_per_part))

    turn_window = Window.partitionBy("conv_id", "part").orderBy(
        "position", "role", "text"
    )
    escaped_df = parts_df.withColumn(
        "number", row_number().over(turn_window)
    ).withColumn("escaped", template.escape(col("role"), col("text")))
    rendered_df = escaped_df.withColumn("rendered", template.render(col("escaped")))
    end = F.sum(F.length("rendered")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    length = F.length("escaped.text")
    span = struct(
        (end - len(template.closing) - length).cast("int").alias("start"),
        length.alias("length"),
    )
    return (
        rendered_df.withColumn("span", when(col("role").isin(*loss_roles), span))
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            array_join(
                sort_array(collect_list(struct("number", "rendered")))["rendered"], ""
            ).alias("text"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
