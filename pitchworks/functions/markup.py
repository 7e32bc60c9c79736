"""Helpers for parsing the XML in a match's event columns.

Many values are truncated mid-element. Spark's XML functions reject such a value entirely, so
regular expressions are used to extract the complete elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, get, lit, regexp_extract_all

from pitchworks.functions.columns import ColumnLike

# Matches a <value> element that is self-closing or contains no nested <value> tag.
_EVENT_PATTERN = r"<value(?:\s*/>|>([^<]*+(?:<(?!/?value>)[^<]*+)*+)</value>)"


def extract_events(xml: ColumnLike) -> Column:
    """Extract the content of each complete <value> element in document order; empty array for null."""
    return regexp_extract_all(coalesce(xml, lit("")), lit(_EVENT_PATTERN))


def extract_child_text(event: ColumnLike, tag: str) -> Column:
    """Extract the raw text of an event's first `tag` child, or null if there is none."""
    return get(regexp_extract_all(event, lit(f"(?s)<{tag}>(.*?)</{tag}>")), 0)


def extract_child_integer(
    event: ColumnLike, tag: str, data_type: str = "bigint"
) -> Column:
    """Extract a child's integer value; null if the child is missing or cannot be cast to `data_type`."""
    return extract_child_text(event, tag).try_cast(data_type)
