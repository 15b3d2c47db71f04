"""Detect personal data (PII) by bootstrapped pattern extraction, using only built-in functions.

Regex recognisers with validators detect e-mail addresses, IP addresses, card numbers and phone
numbers. These *seeds* are used to learn lexical patterns from their context words, their shape, or
both. Patterns and instances form a bipartite graph that is scored iteratively: patterns by the
instances they match, and instances by the high-confidence patterns that match them. The final
patterns detect identifiers the recognisers miss, such as a phone number without its country code.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import bind, row_key, join_findings
from tallyhouse.llm.storage import Materializer, scratch, store

_CONTEXT_CHARS = 48


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_valid_card(value: Column) -> Column:
    """Check for 12 to 19 digits with a valid Luhn checksum."""

    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = F.transform(F.split(F.reverse(_extract_digits(value)), ""), luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
    return F.when(F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0)


def _is_valid_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


# Regex and validator for each kind. Possessive quantifiers and lookbehinds do not affect the
# matches; they keep matching linear and avoid stack overflows on very long alphanumeric runs.
RECOGNISERS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ip),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_valid_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", _is_valid_phone),
}
KINDS = tuple(RECOGNISERS)

# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_TOKEN = r"[\p{L}\p{N}_.%+@-]*[\p{L}\p{N}]"
_DIGIT_GROUPS = r"[+(]?[0-9](?:[ ().-]{0,2}[0-9])++"
_CANDIDATE = (
    r"(?<![\p{L}\p{N}_.%+@-])"
    rf"(?:{_DIGIT_GROUPS}(?:(?=[\p{{L}}_@]){_TOKEN})?|(?=[\p{{L}}_.%+-]*+[0-9@]){_TOKEN})"
)


def _is_plausible_candidate(value: Column) -> Column:
    return (F.length(value) >= 7) & (
        value.contains("@") | (F.length(_extract_digits(value)) >= 4)
    )


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and weights for accepting a learned pattern.

    A pattern's confidence for a kind is the total score of its instances of that kind, divided by
    its weighted instance count plus one. Unlabelled instances are not necessarily false positives,
    so they are down-weighted to ``unknown_weight``, or to ``shaped_unknown_weight`` when both
    context and shape match. A pattern must reach ``min_support`` distinct labelled instances and
    ``min_confidence``. Scores decay over the ``steps`` iterations with distance from the seeds,
    which limits semantic drift.
    """

    steps: int = 3
    min_support: int = 3
    min_confidence: float = 0.6
    unknown_weight: float = 0.5
    shaped_unknown_weight: float = 0.05

    def __post_init__(self) -> None:
        if self.steps < 1:
            raise ValueError("bootstrapping takes at least one step")


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id and ``spans``, an array of ``kind, start, end, base`` structs.

    Offsets are zero-based, end-exclusive and measured in code points. Spans are sorted by start,
    then in ``KINDS`` order. A ``base`` span is a leftmost recogniser match that passes validation;
    base spans of different kinds may overlap. All other spans are learned and never overlap another
    span. ``seeds`` can supply extra known identifiers of any kind, in columns ``kind`` and ``value``.

    Null or empty text has no spans. Ids may be null or duplicated; each row gets the spans of its
    own text, and duplicates do not affect pattern scores. Other columns are ignored.
    """
    key = row_key(id_column, text_column)
    text = F.col(text_column)
    findings = _detect_spans(
        docs.select(key.alias("key"), text.alias("text")), seeds, bootstrap
    )
    output_fields = ("kind", "start", "end", "base")
    spans = F.transform(
        F.coalesce("finding", F.array()),
        lambda span: F.struct(*(span[name].alias(name) for name in output_fields)),
    )
    joined = docs.select(key.alias("key")).join(findings, "key", "left")
    return joined.select(F.col("key.id").alias(id_column), spans.alias("spans"))


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Replace each detected span with a tag such as ``<EMAIL>``, keeping all rows and columns.

    Spans are detected as in :func:`find_personal_data`. Overlapping spans are merged and take the
    first span's tag. Text without spans, including null text, is unchanged.
    """
    key = row_key(id_column, text_column)
    text = F.col(text_column)
    findings = _detect_spans(
        docs.select(key.alias("key"), text.alias("text")), seeds, bootstrap
    )

    def redact(spans: Column) -> dict[str, Column]:
        redacted = bind(
            F.split(text, ""), lambda chars: _replace_spans_with_tags(chars, spans)
        )
        return {text_column: F.when(spans.isNull(), text).otherwise(redacted)}

    return join_findings(docs, key, findings, redact)


def _replace_spans_with_tags(chars: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.array_join(F.slice(chars, start + 1, end - start), "")

    def render_gap_and_tag(span: Column) -> Column:
        tag = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
        is_disjoint = span["start"] >= span["reach"]
        return F.when(
            is_disjoint, F.concat(slice_text(span["reach"], span["start"]), tag)
        )

    suffix = slice_text(F.array_max(spans["end"]), F.size(chars))
    return F.concat(F.array_join(F.transform(spans, render_gap_and_tag), ""), suffix)


def _detect_spans(
    texts: DataFrame, seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return ``key, finding`` for texts with spans. ``reach`` is the maximum end of prior spans."""
    with scratch(texts.sparkSession) as materialize:
        mentions = materialize(_extract_mentions(texts))
        known_values = mentions.filter("kind IS NOT NULL").select("kind", "value")
        if seeds is not None:
            known_values = known_values.union(
                seeds.select("kind", F.lower("value")).dropna()
            )
        known_values = materialize(
            known_values.groupBy("value").agg(F.min("kind").alias("kind"))
        )
        occurrences = mentions.withColumn("pattern", F.explode("patterns"))
        graph = materialize(occurrences.select("pattern", "value").distinct())
        patterns = _learn_confident_patterns(
            graph, known_values, bootstrap, materialize
        )

        span_keys = ["key", "start", "end"]
        pattern_matches = (
            occurrences.filter("kind IS NULL").drop("kind").join(patterns, "pattern")
        )
        value_matches = (
            mentions.filter("kind IS NULL").drop("kind").join(known_values, "value")
        )
        learned = (
            pattern_matches.select(*span_keys, "confidence", "kind")
            .union(value_matches.select(*span_keys, F.lit(1.0), "kind"))
            .groupBy(*span_keys)
            .agg(F.max(F.struct("confidence", "kind"))["kind"].alias("kind"))
        )
        base = mentions.filter("kind IS NOT NULL").select(
            *span_keys, "kind", F.lit(True).alias("base")
        )
        spans = base.union(learned.withColumn("base", F.lit(False))).withColumn(
            "rank", F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int")
        )
        doc_window = Window.partitionBy("key").orderBy("start", "rank")
        preceding = doc_window.rowsBetween(Window.unboundedPreceding, -1)
        with_prev_end = spans.withColumn(
            "reach", F.coalesce(F.max("end").over(preceding), F.lit(0))
        )
        span_list = F.collect_list(
            F.struct("start", "rank", "kind", "end", "base", "reach")
        )
        return store(
            with_prev_end.groupBy("key").agg(F.sort_array(span_list).alias("finding"))
        )


def _extract_mentions(texts: DataFrame) -> DataFrame:
    """Return valid recogniser matches, plus candidates (null kind) that overlap none of them."""
    regexes = {
        **{kind: regex for kind, (regex, _) in RECOGNISERS.items()},
        None: _CANDIDATE,
    }
    matches = F.concat(
        *(
            _find_matches_with_context(F.col("text"), kind, regex)
            for kind, regex in regexes.items()
        )
    )
    matches_df = (
        texts.filter(F.col("text").rlike("[0-9@]"))
        .select("key", F.inline(matches))
        .distinct()
    )

    value = F.col("value")
    is_valid = _is_plausible_candidate(F.col("value"))
    for kind, (_, validator) in RECOGNISERS.items():
        is_valid = F.when(F.col("kind") == kind, validator(value)).otherwise(is_valid)
    end = F.sum("advance").over(Window.partitionBy("key", "kind").orderBy("number"))
    with_offsets = matches_df.withColumn("end", end).withColumn(
        "start", F.col("end") - F.length(value)
    )

    doc_window = Window.partitionBy("key")
    is_base = F.col("kind").isNotNull()
    prev_end = F.max(F.when(is_base, F.col("end"))).over(doc_window.orderBy("start"))
    next_start = F.min(F.when(is_base, F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_base = (prev_end > F.col("start")) | (next_start < F.col("end"))
    mentions = (
        with_offsets.filter(is_valid)
        .withColumn("touches", overlaps_base)
        .filter(is_base | ~F.coalesce("touches", F.lit(False)))
    )
    return mentions.select(
        "key",
        "kind",
        "start",
        "end",
        F.lower(value).alias("value"),
        _lexical_patterns().alias("patterns"),
    )


def _find_matches_with_context(text: Column, kind: str | None, regex: str) -> Column:
    """Return each match with its context and its end offset relative to the previous match's end."""

    def build_match_structs(parsed: Column) -> Column:
        gaps = parsed["gaps"]
        return F.transform(
            parsed["values"],
            lambda value, index: F.struct(
                F.lit(kind).cast("string").alias("kind"),
                index.alias("number"),
                value.alias("value"),
                (F.length(gaps[index]) + F.length(value)).alias("advance"),
                F.right(gaps[index], F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    values = F.regexp_extract_all(text, F.lit(regex), 0)
    gaps = F.split(text, regex)
    return bind(
        F.struct(values.alias("values"), gaps.alias("gaps")), build_match_structs
    )


def _lexical_patterns() -> Column:
    """Build a mention's lexical patterns. ``shaped`` patterns match on both context and shape."""
    word_regex = F.lit(r"[\p{L}\p{N}]+")
    before, after = (
        F.regexp_extract_all(F.lower(side), word_regex, 0)
        for side in ("before", "after")
    )
    second_prev_word = F.try_element_at(before, F.lit(-2))
    prev_word = F.try_element_at(before, F.lit(-1))
    next_word = F.get(after, 0)
    shape = F.regexp_replace(
        F.translate("value", string.digits, "9" * 10), r"\p{L}+", "a"
    )

    def build_pattern(shaped: bool, *parts: Column | str) -> Column:
        columns = [F.lit(part) if isinstance(part, str) else part for part in parts]
        return F.struct(F.concat(*columns).alias("text"), F.lit(shaped).alias("shaped"))

    patterns = F.array(
        build_pattern(False, second_prev_word, " ", prev_word, " <*>"),
        build_pattern(False, prev_word, " <*> ", next_word),
        build_pattern(False, "<", shape, ">"),
        build_pattern(True, prev_word, " <", shape, ">"),
        build_pattern(True, "<", shape, "> ", next_word),
    )
    return F.filter(patterns, lambda pattern: pattern["text"].isNotNull())


def _learn_confident_patterns(
    graph: DataFrame,
    seeds: DataFrame,
    bootstrap: BootstrapConfig,
    materialize: Materializer,
) -> DataFrame:
    """Return the final ``pattern, kind, confidence``. Seeds keep their kind and a score of 1."""
    seeds = seeds.select("value", "kind", F.lit(1.0).alias("confidence"))
    patterns = materialize(_score_patterns(graph, seeds, bootstrap))
    for _ in range(bootstrap.steps - 1):
        candidates = graph.join(patterns, "pattern").select(*seeds.columns).union(seeds)
        best = candidates.groupBy("value").agg(
            F.max(F.struct("confidence", "kind")).alias("best")
        )
        patterns = materialize(
            _score_patterns(
                graph, materialize(best.select("value", "best.*")), bootstrap
            )
        )
    return patterns


def _score_patterns(
    graph: DataFrame, instances: DataFrame, bootstrap: BootstrapConfig
) -> DataFrame:
    unknown_weight = F.when(
        F.col("pattern.shaped"), bootstrap.shaped_unknown_weight
    ).otherwise(bootstrap.unknown_weight)
    pattern_stats = (
        graph.join(instances, "value", "left")
        .groupBy("pattern", "kind")
        .agg(
            F.count("kind").alias("support"),
            F.sum("confidence").alias("evidence"),
            F.sum(F.when(F.col("kind").isNull(), unknown_weight).otherwise(1)).alias(
                "weight"
            ),
        )
    )
    confidence = F.col("evidence") / (
        F.sum("weight").over(Window.partitionBy("pattern")) + 1
    )
    scored = pattern_stats.withColumn("confidence", F.round(confidence, 9))
    meets_thresholds = (F.col("support") >= bootstrap.min_support) & (
        F.col("confidence") >= bootstrap.min_confidence
    )
    return scored.filter(meets_thresholds).select("pattern", "kind", "confidence")
