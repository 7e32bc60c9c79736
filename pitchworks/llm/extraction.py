"""Extract the main text of web pages by diffing each page against the nearest page on the same host.

Pages with neighbouring URL paths share a template. The longest common subsequence (LCS) of their
text lines is that template, and the remaining lines are page-specific content. Markup heuristics
handle the cases a diff cannot: adverts and comments that vary between pages, and paragraphs that
two articles legitimately share.

Pages are sorted by host and path and evenly range-partitioned, so a large host spans many tasks.
The line hashes of the few pages at a partition boundary are replicated to the adjacent partition, so
results do not depend on the boundaries. Only text lines are shuffled, once and in compressed form.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    spark_partition_id,
    translate,
    trim,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from pitchworks.llm.html_lines import (
    ARTICLE,
    FORM,
    FURNITURE,
    HEADER,
    HEADLINE,
    MAIN,
    PROSE,
    extract_text_lines,
)
from pitchworks.llm.tasks import map_batches, to_utf8_bytes

# Number of candidate reference pages on each side of a page. The nearest one may be a duplicate.
NEIGHBOUR_RADIUS = 2

_OUTPUT_BATCH_ROWS = 200


class _Page(NamedTuple):
    """A parsed page. Non-content lines are empty strings, and `lines` is None for boundary replicas."""

    slice: int
    key: bytes
    page_id: object
    url: str | None
    hashes: list[int]
    places: list[int] | None
    lines: list[str] | None


def _sort_key() -> Column:
    """Build a NUL-delimited sort key from host, path and page ID hash. A missing host is left empty."""
    url = translate(trim(coalesce("url", lit(""))), "\0", "")
    url_pattern = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#]*@)?([^/?#]*?)(?::[0-9]*)?(/[^?#]*|)(?:[?#]|$)"
    host, path = (regexp_extract(url, url_pattern, group) for group in (1, 2))
    return concat_ws("\0", lower(host), path, F.hex(xxhash64("page_id"))).cast("binary")


def find_common_lines(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in `left` of a longest common subsequence with `right`."""
    common = set(left).intersection(right)
    indices = [i for i, line in enumerate(left) if line in common]
    aligned = _hirschberg_align(
        [left[i] for i in indices], [line for line in right if line in common], 0
    )
    return {indices[i] for i in aligned}


def _hirschberg_align(left: list[int], right: list[int], offset: int) -> list[int]:
    """Compute LCS indices with Hirschberg's algorithm, avoiding the quadratic dynamic programming table."""
    prefix_length = len(os.path.commonprefix([left, right]))
    aligned = list(range(offset, offset + prefix_length))
    left, right, offset = (
        left[prefix_length:],
        right[prefix_length:],
        offset + prefix_length,
    )
    if len(left) < 2 or not right:
        return aligned + [offset for line in left if line in right]
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[: mid - 1 : -1], right[::-1])
    split = max(range(len(right) + 1), key=lambda i: forward[i] + backward[-1 - i])
    return (
        aligned
        + _hirschberg_align(left[:mid], right[:split], offset)
        + _hirschberg_align(left[mid:], right[split:], offset + mid)
    )


def _lcs_lengths(
    left: list[int], right: list[int], block_size: int = 4096
) -> list[int]:
    """Return the LCS length of `left` with each prefix of `right`, using a blockwise bit-parallel algorithm."""
    lengths, carries = [0], [0] * len(left)
    for block in batched(right, block_size):
        match_masks: dict[int, int] = {}
        for i, line in enumerate(block):
            match_masks[line] = match_masks.get(line, 0) | 1 << i
        row = block_mask = (1 << len(block)) - 1
        for i, line in enumerate(left):
            matches = row & match_masks.get(line, 0)
            total = row + matches + carries[i]
            row, carries[i] = (total | row - matches) & block_mask, total >> len(block)
        for bit in reversed(f"{row:0{len(block)}b}"):
            lengths.append(lengths[-1] + (bit == "0"))
    return lengths


def _find_reference_page(
    page: _Page, neighbours: Iterable[_Page]
) -> tuple[_Page | None, set[int]]:
    """Return the same-host page with the nearest path, and the indices of the lines shared with it.

    A neighbour is skipped as a duplicate if its diff leaves at most half as much text as another's.
    """
    host = page.key[: page.key.index(0) + 1]
    total_size = sum(map(len, page.lines))
    candidates = []
    for neighbour in neighbours:
        if neighbour.key.startswith(host) and len(host) > 1 and neighbour.hashes:
            shared = find_common_lines(page.hashes, neighbour.hashes)
            candidates.append(
                (
                    neighbour,
                    shared,
                    total_size - sum(len(page.lines[i]) for i in shared),
                )
            )
    max_remaining = max(
        (remaining for _, shared, remaining in candidates if shared), default=0
    )
    eligible = [
        (neighbour, shared)
        for neighbour, shared, remaining in candidates
        if 2 * remaining > max_remaining and shared
    ]
    return max(
        eligible,
        key=lambda pair: len(os.path.commonprefix([page.key, pair[0].key])),
        default=(None, set()),
    )


def _is_content_candidate(flags: int) -> bool:
    """Return whether a line's region flags allow it to be content. In a header, only an article headline can be."""
    is_headline = flags & HEADLINE and flags & (ARTICLE | MAIN)
    return not flags & (FURNITURE | FORM if is_headline else FURNITURE | FORM | HEADER)


def _strip_boilerplate(page: _Page, shared: set[int]) -> str:
    """Remove shared template lines, then any lines that the markup puts outside the article."""
    content = [
        (line, flags)
        for i, (line, flags) in enumerate(zip(page.lines, page.places))
        if line and (i not in shared or (flags & ARTICLE and flags & PROSE))
    ]
    content_size = sum(len(line) for line, _ in content)
    for region in (ARTICLE, MAIN):
        # A small region without the headline is a teaser for another article.
        region_lines = [(line, flags) for line, flags in content if flags & region]
        if (
            any(flags & HEADLINE for _, flags in region_lines)
            or 3 * sum(len(line) for line, _ in region_lines) > content_size
        ):
            content = [
                (line, flags) for line, flags in content if flags & (region | HEADLINE)
            ]
            break
    return "\n\n".join(line for line, _ in content)


def _extract_sorted_pages(pages: Iterable[_Page]) -> Iterator[tuple]:
    """Extract text with a sliding window over URL-sorted pages. Boundary replicas produce no output."""
    window: deque[_Page | None] = deque(
        [None] * (2 * NEIGHBOUR_RADIUS), 2 * NEIGHBOUR_RADIUS + 1
    )
    for next_page in chain(pages, [None] * NEIGHBOUR_RADIUS):
        window.append(next_page)
        page = window[NEIGHBOUR_RADIUS]
        if page and page.lines is not None:
            nearest_first = (
                window[NEIGHBOUR_RADIUS + direction * distance]
                for distance in range(1, NEIGHBOUR_RADIUS + 1)
                for direction in (-1, 1)
            )
            reference, shared = _find_reference_page(page, filter(None, nearest_first))
            yield page.page_id, page.url, _strip_boilerplate(
                page, shared
            ), reference and reference.page_id, len(shared)


class _RangePartitions:
    """Evenly sized range partitions of the sort key, defined by the first and last few keys of each."""

    def __init__(self, boundaries: Iterable[tuple[bytes, int]]):
        boundaries = sorted(boundaries) or [(b"", 0)]
        self._keys = [key for key, _ in boundaries]
        self._slices = [partition_id for _, partition_id in boundaries]

    def of(self, key: bytes) -> tuple[int, set[int]]:
        """Return the key's partition and the other partitions with a page within `NEIGHBOUR_RADIUS` of it."""
        low = bisect_left(self._keys, key)
        high = bisect_right(self._keys, key)
        partition_id = self._slices[max(high - 1, 0)]
        return partition_id, set(
            self._slices[max(low - NEIGHBOUR_RADIUS, 0) : high + NEIGHBOUR_RADIUS]
            if low < high
            else ()
        ) - {partition_id}


def _compute_range_partitions(
    keys_df: DataFrame, num_partitions: int
) -> _RangePartitions:
    """Compute partition boundaries, collecting at most `2 * NEIGHBOUR_RADIUS` keys per partition."""

    def get_boundary_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        boundary_rows = []
        for batch in batches:
            rows = [*boundary_rows, *zip(*batch.to_pydict().values())]
            boundary_rows = (
                rows[:NEIGHBOUR_RADIUS] + rows[NEIGHBOUR_RADIUS:][-NEIGHBOUR_RADIUS:]
            )
        if boundary_rows:
            yield list(zip(*boundary_rows))

    sorted_df = keys_df.repartitionByRange(num_partitions, "key").sortWithinPartitions(
        "key"
    )
    partitioned_df = sorted_df.withColumn("slice", spark_partition_id())
    return _RangePartitions(
        map(
            tuple,
            map_batches(
                partitioned_df, get_boundary_keys, "key binary, slice int"
            ).collect(),
        )
    )


def extract_main_text(pages: DataFrame, slices: int | None = None) -> DataFrame:
    """Return `page_id`, `url` and the main `text` for each row of `pages` (`page_id`, `url`, `html`).

    Text blocks are separated by a blank line. `partner_id` identifies the reference page used for
    the diff, and `n_shared` is the number of lines shared with it. `slices` sets the number of
    partitions and defaults to `spark.sql.shuffle.partitions`.

    Null or empty HTML produces empty text. A page that has no host, is the only page on its host or
    neighbours only its own duplicates has no reference page and is cleaned by markup heuristics alone.
    Ties between equally near pages go to the earlier one. Duplicate input rows each produce an output
    row, and other columns are ignored.
    """
    num_partitions = slices or int(
        pages.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    keyed_df = pages.select(
        _sort_key().alias("key"), "page_id", "url", to_utf8_bytes("html").alias("html")
    )
    partitions = _compute_range_partitions(keyed_df.select("key"), num_partitions)

    def parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            parsed_rows = []
            for key, page_id, url, markup in zip(*batch.to_pydict().values()):
                lines = extract_text_lines(markup.decode(errors="replace"))
                hashes = [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
                region_flags = [line.place for line in lines]
                texts = [
                    line.text if _is_content_candidate(line.place) else ""
                    for line in lines
                ]
                partition_id, replica_partitions = partitions.of(key)
                parsed_rows.append(
                    (
                        partition_id,
                        key,
                        page_id,
                        url,
                        hashes,
                        region_flags,
                        zlib.compress("\n".join(texts).encode(), 1),
                    )
                )
                parsed_rows += [
                    (replica_partition, key, page_id, url, hashes, None, None)
                    for replica_partition in replica_partitions
                ]
            yield list(zip(*parsed_rows))

    def diff_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        sorted_pages = (
            _Page(*row, compressed and zlib.decompress(compressed).decode().split("\n"))
            for batch in batches
            for *row, compressed in zip(*batch.to_pydict().values())
        )
        return (
            list(zip(*rows))
            for rows in batched(_extract_sorted_pages(sorted_pages), _OUTPUT_BATCH_ROWS)
        )

    id_type = keyed_df.schema["page_id"].dataType.simpleString()
    id_fields = f"page_id {id_type}, url string"
    parsed_schema = f"slice int, key binary, {id_fields}, hashes array<long>, places array<tinyint>, lines binary"
    sorted_df = (
        map_batches(keyed_df, parse_pages, parsed_schema)
        .repartitionById(num_partitions, "slice")
        .sortWithinPartitions("key")
    )
    return map_batches(
        sorted_df,
        diff_pages,
        f"{id_fields}, text string, partner_id {id_type}, n_shared long",
    )
