"""URL filtering based on allow/block rules and link-based host reputation.

Trust propagates from trusted hosts along outgoing links (TrustRank). Distrust propagates from
blocked hosts back along incoming links (Anti-TrustRank). Both are personalised PageRank over the
host graph, computed with built-in functions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import ascii_lower, url_host, url_path
from tallyhouse.llm.storage import Materializer, scratch, store
from tallyhouse.sources.tables import create_control_df

ALLOW, BLOCK = "allow", "block"

# Comments and scripts are matched only to be skipped; group 1 captures the host of an anchor href.
_LINK_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"""|a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++))"""
)


@dataclass(frozen=True)
class PropagationOptions:
    """Settings for reputation propagation and the distrust threshold for blocking a host.

    Each seed starts with a score of 1. In each iteration, a host splits the score it just received,
    scaled by ``damping``, evenly among its neighbours, until no host receives ``tolerance`` or
    more. A host is blocked if its distrust reaches ``threshold`` and exceeds its trust. Scores are
    not normalised by the number of seeds, so the same threshold works for any crawl.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    threshold: float = 0.25

    def __post_init__(self) -> None:
        if not 0 <= self.damping < 1 or self.tolerance <= 0:
            raise ValueError("damping must be from 0 to below 1, and tolerance above 0")


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules for :func:`classify_urls` from a short list of ``(verdict, host, path)``."""
    return create_control_df(spark, rules, "verdict string, host string, path string")


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: Sequence[str] = (),
    propagation: PropagationOptions = PropagationOptions(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``, and may be of any size. A rule
    matches URLs on its host or any subdomain by path prefix. The longest match takes precedence,
    and ``block`` wins ties. If no rule matches, the verdict is based on the host's reputation.

    Trusted seeds are hosts with an ``allow`` rule. Blocked seeds are hosts with a ``block`` rule on
    the root path, and hosts whose name contains one of ``blocked_words`` as a whole word.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML
    yields no links, and links are deduplicated. Ids are only passed through, so they may be null or
    duplicated. Rules containing a null are ignored, as are any extra columns.
    """
    urls = pages.select(
        F.col(id_column).alias("id"),
        url_host(url_column).alias("host"),
        url_path(url_column).alias("path"),
    )
    with scratch(pages.sparkSession) as materialize:
        links = materialize(extract_host_links(pages, url_column, html_column))
        hostnames = (
            urls.select("host")
            .union(links.select("target"))
            .filter("host != ''")
            .distinct()
        )
        hosts = materialize(_with_rules(hostnames, rules))
        scores = compute_reputation_scores(
            links, _select_seed_hosts(hosts, blocked_words), propagation, materialize
        )
        scored_hosts = store(hosts.join(scores, "host", "left"))

    matching_rules = F.filter(
        "rules", lambda rule: F.startswith(F.col("path"), rule["path"])
    )
    scored_urls = urls.join(scored_hosts, "host", "left").fillna(
        0, ["trust", "distrust"]
    )
    scored_urls = scored_urls.withColumn("best", F.array_max(matching_rules))
    is_distrusted = (F.col("distrust") >= propagation.threshold) & (
        F.col("distrust") > F.col("trust")
    )
    return scored_urls.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        F.concat("best.host", "best.path").alias("rule"),
        F.coalesce("best.verdict", F.when(is_distrusted, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "trust",
        "distrust",
    )


def extract_host_links(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Extract distinct ``source, target`` host pairs from anchor tags, excluding self-links."""
    targets = F.array_remove(
        F.regexp_extract_all(html_column, F.lit(_LINK_PATTERN), 1), ""
    )
    anchors = pages.select(
        url_host(url_column).alias("source"), F.explode(targets).alias("target")
    )
    links = anchors.withColumn("target", ascii_lower(F.col("target")))
    return links.filter("source != '' AND source != target").distinct()


def compute_reputation_scores(
    links: DataFrame,
    seeds: DataFrame,
    propagation: PropagationOptions,
    materialize: Materializer,
) -> DataFrame:
    """Compute ``host, trust, distrust`` for every host reached from ``seeds``.

    ``seeds`` has the columns ``host`` and ``trusted``. PageRank is summed as a power series: each
    term is the previous one propagated along the edges.
    """
    edges = links.selectExpr(
        "stack(2, true, source, target, false, target, source) AS (trusted, host, receiver)"
    )
    sender_keys = ["trusted", "host"]
    out_degrees = materialize(
        edges.groupBy(*sender_keys).agg(F.count("*").alias("degree"))
    )
    terms = [
        materialize(
            seeds.select(*sender_keys).distinct().withColumn("mass", F.lit(1.0))
        )
    ]
    while (terms[-1].select(F.max("mass")).first()[0] or 0) >= propagation.tolerance:
        contribution = (propagation.damping * F.col("mass") / F.col("degree")).alias(
            "share"
        )
        contributions = materialize(
            terms[-1].join(out_degrees, sender_keys).select(*sender_keys, contribution)
        )
        by_receiver = edges.join(contributions, sender_keys).groupBy(
            "trusted", F.col("receiver").alias("host")
        )
        terms.append(materialize(by_receiver.agg(F.sum("share").alias("mass"))))
    return (
        reduce(DataFrame.union, terms)
        .groupBy("host")
        .agg(
            F.sum(F.when(F.col("trusted"), F.col("mass")).otherwise(0)).alias("trust"),
            F.sum(F.when(F.col("trusted"), 0).otherwise(F.col("mass"))).alias(
                "distrust"
            ),
        )
    )


def _with_rules(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Add a ``rules`` array holding the rules for each host and its parent domains."""
    valid_rules = rules.dropna(subset=["verdict", "host", "path"])
    rule = F.struct(
        F.length(F.concat("host", "path")).alias("length"), "verdict", "host", "path"
    )
    rules_by_domain = valid_rules.select(
        ascii_lower(F.col("host")).alias("domain"), rule.alias("rule")
    )
    n_labels = F.size(F.split("host", r"\."))
    max_depth = valid_rules.select(F.max(n_labels)).first()[0] or 1
    depths = F.explode(F.sequence(F.lit(1), F.least(n_labels, F.lit(max_depth))))
    host_suffixes = hosts.withColumn("depth", depths).selectExpr(
        "host", "substring_index(host, '.', -depth) AS domain"
    )
    host_rules = host_suffixes.join(rules_by_domain, "domain", "left")
    return host_rules.groupBy("host").agg(F.collect_set("rule").alias("rules"))


def _select_seed_hosts(hosts: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    is_trusted = F.exists("rules", lambda rule: rule["verdict"] == ALLOW)
    is_blocked = F.exists(
        "rules", lambda rule: (rule["verdict"] == BLOCK) & rule["path"].isin("", "/")
    )
    is_blocked |= F.exists(
        F.split("host", "[^a-z]+"), lambda word: word.isin(*blocked_words)
    )
    return (
        hosts.filter(is_trusted)
        .select("host", F.lit(True).alias("trusted"))
        .union(hosts.filter(is_blocked).select("host", F.lit(False)))
    )
