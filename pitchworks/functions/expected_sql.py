"""DuckDB SQL versions of the cleansing and parsing rules, used by the `*_sql` reference queries."""

from __future__ import annotations

from pitchworks.schemas import TEXT, WHOLE_NUMBER, TableSpec

_WHITESPACE_CHARS = r" \t\n\v\f\r"


def has_text(text: str) -> str:
    """Return a SQL predicate that is true for non-blank text."""
    return f"coalesce(regexp_matches({text}, '[^{_WHITESPACE_CHARS}]'), false)"


def non_blank(text: str) -> str:
    """Return SQL that converts blank text to null."""
    return f"CASE WHEN {has_text(text)} THEN {text} END"


def truncated(text: str) -> str:
    """Return SQL for the longest prefix that fits in 256 bytes, found by trying every length."""
    max_length_sql = f"list_max(list_filter(range(64, 257), lambda n: strlen(left({text}, n)) <= 256))"
    return f"""CASE WHEN strlen(left({text}, 256)) <= 256 THEN left({text}, 256)
                    WHEN {text} IS NOT NULL THEN left({text}, {max_length_sql}) END"""


def loaded_text(text: str) -> str:
    """Return SQL that applies the load rules for text: null if blank, otherwise truncated."""
    return f"CASE WHEN {has_text(text)} THEN {truncated(text)} END"


def first_token(text: str) -> str:
    """Return SQL for the first whitespace-delimited token, ignoring leading whitespace."""
    return f"nullif(regexp_extract({text}, '[^{_WHITESPACE_CHARS}]+'), '')"


def parse_day_sql(text: str) -> str:
    """Return SQL that parses the leading date of a string, yielding null if it is invalid."""
    token = first_token(text)
    return rf"""CASE WHEN regexp_full_match({token}, '\d{{4}}-\d\d?-\d\d?')
                     THEN try_cast({token} AS DATE) END"""


def loaded_table_sql(
    spec: TableSpec, source: str | None = None, columns: list[str] | None = None
) -> str:
    """Build a subquery that applies the load rules to a source table or a subset of its columns."""
    rules = {
        TEXT: loaded_text,
        WHOLE_NUMBER: "try_cast(round({}) AS DECIMAL(18, 0))".format,
    }
    replacements = ", ".join(
        f'{rules[field.dataType](f'"{field.name}"')} AS "{field.name}"'
        for field in spec.schema
        if field.dataType in rules and field.name in (columns or spec.columns)
    )
    select_list = ", ".join(columns or "*")
    return f"(SELECT * REPLACE ({replacements}) FROM (SELECT {select_list} FROM {source or spec.name}))"
