"""Pure Python reference implementations for verifying the operators on small inputs."""

from collections import Counter
from collections.abc import Iterable


def like(pattern: str, text: str) -> bool:
    reachable, symbols = {0}, iter(pattern)
    for symbol in symbols:
        if symbol == "%":
            reachable = set(range(min(reachable, default=len(text) + 1), len(text) + 1))
        elif symbol == "_":
            reachable = {pos + 1 for pos in reachable if pos < len(text)}
        else:
            literal = next(symbols, None) if symbol == "\\" else symbol
            reachable = {pos + 1 for pos in reachable if text[pos : pos + 1] == literal}
    return len(text) in reachable


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(longer) == len(shorter) + 1 and any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def components(edges: Iterable[tuple]) -> dict:
    """Map each vertex to the set of vertices in its connected component."""
    component_by_vertex: dict = {}
    for a, b, *_ in edges:
        merged = component_by_vertex.get(a, {a}) | component_by_vertex.get(b, {b})
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return component_by_vertex


def modularity(edges: list[tuple], community: dict) -> float:
    total_weight = sum(weight for _, _, weight in edges)
    volumes = Counter()
    for a, b, weight in edges:
        volumes[community[a]] += weight
        volumes[community[b]] += weight
    internal_weight = sum(
        weight for a, b, weight in edges if community[a] == community[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight / 2) ** 2 for volume in volumes.values()
    )


def area_under_roc(scores: list, labels: list[bool]) -> float:
    positives = [score for score, label in zip(scores, labels) if label]
    negatives = [score for score, label in zip(scores, labels) if not label]
    u_statistic = sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
    return u_statistic / len(positives) / len(negatives)
