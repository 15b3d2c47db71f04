"""Test corpus builders and brute-force reference helpers for the tests in this package."""

import random

from tallyhouse.sources.tables import create_control_df

# Column names that the operators also use, included to catch name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "digest",
    "row",
    "size",
    "start",
    "tokens",
    "_found",
    "finding",
    "score",
    "id",
)


def make_documents_df(spark, rows):
    """Build a DataFrame from (doc_id, text) rows, adding columns with potentially conflicting names."""
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} int" for name in CONFLICTING_COLUMNS)]
    )
    return create_control_df(
        spark, [(*row, *[7] * len(CONFLICTING_COLUMNS)) for row in rows], schema
    )


def to_sorted_tuples(rows):
    """Convert rows to tuples and sort them in a null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def random_words(rng: random.Random, n: int, vocab_size: int = 5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n)]


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}


def uses_python_workers(df) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(marker in plan for marker in ("Python", "Pandas", "InArrow"))


def get_shuffle_metrics(df, metric: str) -> list[int]:
    """Return ``metric`` for each shuffle, last shuffle first. ``df`` must have run with AQE disabled."""
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == "Exchange"
    ]
