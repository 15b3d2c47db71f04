"""Extract the main text of web pages by diffing each page against its nearest neighbour.

Pages on the same host with similar paths are assumed to share a template. Each page is paired with
the page at the nearest different path, their text lines are aligned by longest common subsequence
(LCS), and the aligned lines are removed.

Diffing misses ads, menus and comments that vary between pages, and would remove a paragraph that
two articles happen to share. Markup therefore takes precedence wherever it identifies a line as
boilerplate or article content.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.columns import digest, text_or_empty, url_host, url_path
from tallyhouse.llm.html_lines import LineRole, extract_text_lines
from tallyhouse.llm.ordering import with_next_row
from tallyhouse.llm.storage import Materializer, scratch, store
from tallyhouse.llm.tasks import map_columns
from tallyhouse.operators.joins import broadcast_if_small


def extract_main_text(
    pages: DataFrame,
    trust_markup: bool = True,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return the id, URL, main ``text`` and ``n_chars`` for each row.

    Text blocks are joined in document order with a single space. If ``trust_markup`` is false, only
    diffing is used. Pages at the same path are never paired, since they usually contain the same
    article, and a neighbour that shares all of a page's lines is skipped as a duplicate. Pages with
    no neighbour or no host are filtered by markup only.

    Null HTML yields an empty string. Ids do not affect extraction and may be null or duplicated.
    Duplicate rows get the same text. Other columns are ignored.
    """
    url = F.col(url_column)
    html = text_or_empty(html_column)
    rows = pages.select(
        F.col(id_column).alias("id"),
        url.alias("url"),
        digest(url, html).alias("page"),
        F.struct(url_host(url).alias("host"), url_path(url).alias("path")).alias(
            "place"
        ),
        html.alias("html"),
    )
    output_schema = "hashes array<long>, lines array<struct<at: int, unmarked: boolean, text: string>>"
    parsed = store(
        map_columns(
            rows,
            ["html"],
            lambda htmls: _parse_pages(htmls, trust_markup),
            output_schema,
        )
    )

    with scratch(pages.sparkSession) as materialize:
        eligible_pages = parsed.filter("place.host != '' AND size(hashes) > 0")
        paired = eligible_pages.join(
            _find_neighbour_pages(eligible_pages, materialize), "place"
        ).select("page", "hashes", "neighbours", "lines.at", "lines.unmarked")
        input_columns = ["hashes", "neighbours", "at", "unmarked"]
        flagged = map_columns(
            paired, input_columns, _flag_template_lines, "deleted array<boolean>"
        )
        deletions = store(flagged.filter(F.array_contains("deleted", True)).distinct())

    content_lines = F.filter(
        "lines", lambda _, i: ~F.coalesce(F.get("deleted", i), F.lit(False))
    )
    texts = parsed.join(broadcast_if_small(deletions), "page", "left").select(
        F.col("id").alias(id_column),
        F.col("url").alias(url_column),
        F.array_join(content_lines["text"], " ").alias("text"),
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def _parse_pages(htmls: pa.Array, trust_markup: bool) -> tuple[list, list]:
    """Return the hashes of all lines and the candidate article lines for each page."""
    hashes, candidates = [], []
    for html in htmls.to_pylist():
        lines = _build_alignment_units(extract_text_lines(html), trust_markup)
        hashes.append([xxh3_64_intdigest(line.encode()) >> 1 for line, _ in lines])
        candidates.append(
            [
                (i, role == LineRole.UNMARKED, line)
                for i, (line, role) in enumerate(lines)
                if role != LineRole.FURNITURE
            ]
        )
    return hashes, candidates


def _build_alignment_units(
    lines: list[tuple[str, LineRole]], trust_markup: bool
) -> list[tuple[str, LineRole]]:
    """Return the lines to align, merging consecutive article lines if ``trust_markup`` is set."""
    if not trust_markup:
        return [(line, LineRole.UNMARKED) for line, _ in lines]
    units = []
    for role, run in groupby(lines, key=lambda entry: entry[1]):
        units += (
            [(" ".join(line for line, _ in run), role)]
            if role == LineRole.ARTICLE
            else run
        )
    return units


def _find_neighbour_pages(pages: DataFrame, materialize: Materializer) -> DataFrame:
    """Return the line hashes of the previous and next paths per (host, path), nearest first."""
    path_hashes = materialize(
        pages.groupBy("place").agg(F.min("hashes").alias("hashes"))
    )
    with_next = with_next_row(path_hashes, "place")
    adjacent = with_next.filter("place.host = next.place.host AND place < next.place")
    prefix_length = _common_prefix_length(F.col("place.path"), F.col("next.place.path"))
    candidates = adjacent.withColumn("closeness", prefix_length).selectExpr(
        "closeness",
        "stack(2, place, next.hashes, next.place, hashes) AS (place, hashes)",
    )
    nearest_first = F.sort_array(
        F.collect_list(F.struct("closeness", "hashes")), asc=False
    )
    return materialize(
        candidates.groupBy("place").agg(nearest_first["hashes"].alias("neighbours"))
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    char_matches = F.zip_with(
        F.split(left, ""), F.split(right, ""), lambda a, b: a.eqNullSafe(b)
    )
    return F.array_position(char_matches, False) - 1


def _flag_template_lines(*columns: pa.Array) -> list[list]:
    """Return a boolean mask per page indicating which candidate lines to remove."""
    masks = []
    for hashes, neighbours, indices, unmarked in zip(
        *(column.to_pylist() for column in columns)
    ):
        alignments = (
            set(longest_common_subsequence(hashes, other)) for other in neighbours
        )
        shared = next(
            (matched for matched in alignments if not matched.issuperset(indices)), ()
        )
        masks.append(
            [is_unmarked and i in shared for i, is_unmarked in zip(indices, unmarked)]
        )
    return [masks]


def longest_common_subsequence(left: Sequence[int], right: Sequence[int]) -> list[int]:
    """Return the indices in ``left`` of a longest common subsequence with ``right``."""
    common = set(left).intersection(right)
    indices = [i for i, value in enumerate(left) if value in common]
    matched = _align(
        [left[i] for i in indices], [value for value in right if value in common], 0
    )
    return [indices[i] for i in matched]


def _align(left: list[int], right: list[int], offset: int) -> list[int]:
    """Compute LCS indices in linear space using Hirschberg's algorithm."""
    if left == right:
        return list(range(offset, offset + len(left)))
    if len(left) < 2 or not right:
        return [offset] if left and left[0] in right else []
    mid = len(left) // 2
    lengths = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    return _align(left[:mid], right[:split], offset) + _align(
        left[mid:], right[split:], offset + mid
    )


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    values = np.array(right)
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (values == value))
        )
    return row
