"""Brute-force reference implementations of jobs that cannot be expressed in SQL."""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Hashable, Iterable
from itertools import combinations, pairwise

import numpy as np
import regex

Place = tuple[float, float]


def score_phrases(
    text: str | None, stop_words: Collection[str]
) -> list[tuple[str, int]]:
    """Return the top ten ``(phrase, score)`` pairs for a text."""
    if text is None or len(text.split()) < 30:
        return []
    tokens = regex.findall(r"\p{L}+", text.lower())
    filtered_tokens = [
        token for token in tokens if len(token) >= 3 and token not in stop_words
    ]
    counts = Counter(filtered_tokens)
    edges = defaultdict(Counter)
    for a, b in pairwise(filtered_tokens):
        if a != b:
            edges[a][b] += 1
            edges[b][a] += 1
    rank = prior = {
        word: 10**9 * n // len(filtered_tokens) for word, n in counts.items()
    }
    for _ in range(5):
        inflow = {
            word: sum(
                rank[neighbor] * n // edges[neighbor].total()
                for neighbor, n in edges[word].items()
            )
            for word in counts
        }
        rank = {word: (15 * prior[word] + 85 * inflow[word]) // 100 for word in counts}
    bigrams = [
        (a, b)
        for (a, b), n in Counter(pairwise(tokens)).items()
        if a != b
        and a in counts
        and b in counts
        and n >= 2
        and 4 * n >= counts[a] + counts[b]
    ]
    unigrams = [
        (word,) for word in counts if not any(word in bigram for bigram in bigrams)
    ]
    scores = {
        " ".join(words): sum(rank[w] * len(w) for w in words)
        for words in bigrams + unigrams
    }
    return sorted(scores.items(), key=lambda entry: (-entry[1], entry[0]))[:10]


def meters_between(a: Place, b: Place) -> float:
    """Return the great-circle distance in meters, using the haversine formula."""
    lat_term = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    lon_term = math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    haversine = (
        lat_term
        + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * lon_term
    )
    return 2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1)))


def components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> set[frozenset]:
    """Return the connected components of a graph."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(map(frozenset, component_by_node.values()))


def districts(
    coordinates: dict[str, Place], radius_meters: float
) -> list[tuple[str, str, int]]:
    """Cluster by pairwise distance and return ``(business_id, district_id, district_size)``."""
    edges = [
        p
        for p in combinations(coordinates, 2)
        if meters_between(*map(coordinates.get, p)) <= radius_meters
    ]
    return [
        (business_id, min(cluster), len(cluster))
        for cluster in components(coordinates, edges)
        for business_id in cluster
    ]


def adjusted_stars(
    ratings: list[tuple[str, str, int]], penalty: float
) -> dict[str, float]:
    """Return the global mean plus each business's bias, solving the dense normal equations."""
    features = sorted(
        {("b", b) for _, b, _ in ratings} | {("u", u) for u, _, _ in ratings}
    )
    feature_index = {feature: index for index, feature in enumerate(features)}
    design = np.zeros((len(ratings), len(features)))
    for row, (user, business, _) in enumerate(ratings):
        design[row, [feature_index["u", user], feature_index["b", business]]] = 1
    stars = np.array([rating for _, _, rating in ratings], dtype=float)
    normal_matrix = design.T @ design + penalty * np.eye(len(features))
    biases = np.linalg.solve(normal_matrix, design.T @ (stars - stars.mean()))
    return {
        entity_id: stars.mean() + biases[i]
        for (kind, entity_id), i in feature_index.items()
        if kind == "b"
    }
