"""Removing runs of lines that occurred earlier in the corpus, with built-in functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind, digest, row_key, join_findings
from tallyhouse.llm.storage import scratch, store


def remove_repeated_lines(
    docs: DataFrame,
    window: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` without the lines that a later occurrence of ``window`` consecutive lines covers.

    Every row and column is returned, with the text replaced and ``n_lines_removed`` added or
    replaced. Lines end at a line feed and are compared without surrounding spaces, tabs and
    carriage returns. Blank lines are skipped when windows are formed, and go only if they lie
    inside a removed window.

    The first occurrence is that with the least id (null first), then the least hash of the text,
    then the least line number, so a document can also repeat itself. Rows with the same id and
    text count as one document and get the same result. Null texts and texts with fewer than
    ``window`` lines stay as they are; a text that loses all its lines becomes empty.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    key = row_key(id_column, text_column)
    lines = F.split(text_column, "\n")
    with scratch(docs.sparkSession) as keep:
        hashed = docs.select(
            key.alias("key"), _hash_line_windows(lines, window).alias("windows")
        )
        windows = keep(
            hashed.select("key", F.inline_outer("windows")).filter("digest IS NOT NULL")
        )
        place = F.struct("key", "start")
        counted = windows.groupBy("digest").agg(
            F.min(place).alias("first"), F.count("*").alias("n")
        )
        repeated = keep(counted.filter("n > 1").drop("n"))
        later = windows.join(repeated, "digest").filter(place != F.col("first"))
        in_order = F.sort_array(F.collect_list(F.struct("start", "end")))
        covered = store(
            later.select("key", "start", "end")
            .distinct()
            .groupBy("key")
            .agg(_merge_windows(in_order).alias("finding"))
        )

    def without(runs: Column) -> dict[str, Column]:
        rest = F.array_join(
            bind(lines, lambda held: _lines_outside_runs(held, runs)), "\n"
        )
        n_removed = F.aggregate(
            runs, F.lit(0), lambda n, run: n + run["end"] - run["start"]
        )
        return {
            text_column: F.when(runs.isNull(), F.col(text_column)).otherwise(rest),
            "n_lines_removed": F.coalesce(n_removed, F.lit(0)).cast("long"),
        }

    return join_findings(docs, key, covered, without)


def _hash_line_windows(lines: Column, size: int) -> Column:
    """``digest, start, end`` of every ``size`` consecutive lines that are not blank."""

    def numbered(line: Column, at: Column) -> Column:
        return F.struct(F.btrim(line, F.lit(" \t\r")).alias("line"), at.alias("at"))

    def over(filled: Column) -> Column:
        return F.transform(
            F.slice(filled, 1, F.greatest(F.size(filled) - size + 1, F.lit(0))),
            lambda head, i: F.struct(
                digest(*(filled[i + step]["line"] for step in range(size))).alias(
                    "digest"
                ),
                head["at"].alias("start"),
                (filled[i + size - 1]["at"] + 1).alias("end"),
            ),
        )

    return bind(
        F.filter(F.transform(lines, numbered), lambda entry: entry["line"] != ""), over
    )


def _merge_windows(windows: Column) -> Column:
    """Sorted windows, whose ends rise with their starts, as runs that do not touch."""

    def runs(held: Column) -> Column:
        opening = F.filter(
            held, lambda w, i: (i == 0) | (F.get(held, i - 1)["end"] < w["start"])
        )
        closing = F.filter(
            held,
            lambda w, i: (i == F.size(held) - 1)
            | (w["end"] < F.get(held, i + 1)["start"]),
        )
        return F.zip_with(
            opening, closing, lambda first, last: first.withField("end", last["end"])
        )

    return bind(windows, runs)


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    def gap_before(i: Column) -> Column:
        start = F.coalesce(F.get(runs, i - 1)["end"], F.lit(0))
        end = F.coalesce(F.get(runs, i)["start"], F.size(lines))
        return F.slice(lines, start + 1, end - start)

    return F.flatten(F.transform(F.sequence(F.lit(0), F.size(runs)), gap_before))
