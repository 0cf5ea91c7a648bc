"""Brute-force reference implementations of the library's algorithms on plain lists of rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction


def drop_incomplete_records(records):
    return [record for record in records if all(record)]


def unescape(text: str) -> str:
    def decode(match: re.Match) -> str:
        escapes = re.findall(r"\\u....", match[0])
        code_units = [int(escape[2:], 16) for escape in escapes] + [0]
        decoded, i = "", 0
        while i < len(escapes):
            if 0xD800 <= code_units[i] < 0xDC00 <= code_units[i + 1] < 0xE000:
                decoded += chr(
                    0x10000
                    + (code_units[i] - 0xD800) * 0x400
                    + code_units[i + 1]
                    - 0xDC00
                )
                i += 1
            else:
                decoded += (
                    escapes[i]
                    if 0xD800 <= code_units[i] < 0xE000
                    else chr(code_units[i])
                )
            i += 1
        return decoded

    return re.sub(r"(\\u[0-9a-fA-F]{4})+", decode, text)


CSV_ESCAPES = {r"\'": "'", r"\\": "\\", r"\n": "\n", r"\r": "\r"}


def parse_csv_fields(line: str, n_fields: int) -> list[str] | None:
    """Parse the first `n_fields` fields character by character; return None if any is invalid."""
    fields, pos = [], 0
    while len(fields) < n_fields:
        value = ""
        if line[pos : pos + 1] == "'":
            pos += 1
            while line[pos : pos + 2] not in ("'", "',"):
                if pos >= len(line):
                    return None
                unescaped = CSV_ESCAPES.get(line[pos : pos + 2])
                value += unescaped or line[pos]
                pos += 2 if unescaped else 1
            pos += 2
        else:
            value = line[pos:].split(",")[0]
            pos += len(value) + 1
        if not value:
            return None
        fields.append(value)
    return fields


def compute_profiles(edges) -> dict[tuple, Counter]:
    counts = defaultdict(Counter)
    for lang, subject, predicate, object_ in drop_incomplete_records(edges):
        counts[lang, subject][predicate, 0] += 1
        counts[lang, object_][predicate, 1] += 1
    return dict(counts)


def types(assertions) -> dict[tuple, Counter]:
    counts = defaultdict(Counter)
    for lang, resource, type_ in drop_incomplete_records(assertions):
        counts[lang, resource][type_] += 1
    return dict(counts)


def unit(profile: Counter) -> dict:
    norm = math.hypot(*profile.values())
    return {feature: tf / norm for feature, tf in profile.items()}


def model(edges, assertions) -> tuple[dict, dict]:
    """Return the type percentages and weight per `(lang, predicate, outin)` as exact fractions."""
    profiles = compute_profiles(edges)
    resource_types = types(assertions)
    resource_counts = Counter(lang for lang, _ in profiles)
    type_counts = Counter(
        (lang, type_) for lang, _, type_ in drop_incomplete_records(assertions)
    )
    totals = Counter()
    cooccurrences = defaultdict(Counter)
    for (lang, resource), profile in profiles.items():
        for feature, tf in profile.items():
            totals[(lang, *feature)] += tf
            for type_, n_assertions in resource_types.get((lang, resource), {}).items():
                cooccurrences[(lang, *feature)][type_] += tf * n_assertions
    percentages = {
        key: {type_: Fraction(n, totals[key]) for type_, n in counts.items()}
        for key, counts in cooccurrences.items()
    }
    weights = {
        key: sum(
            (share - Fraction(type_counts[key[0], type_], resource_counts[key[0]])) ** 2
            for type_, share in shares.items()
        )
        for key, shares in percentages.items()
    }
    return percentages, weights


def compute_scores(edges, percentages, weights) -> dict[tuple, float]:
    """Score every resource-type pair with a nonzero total weight, without pruning any votes."""
    votes, total_weights = Counter(), Counter()
    for (lang, resource), profile in compute_profiles(edges).items():
        for feature, tf in profile.items():
            for type_, share in percentages.get((lang, *feature), {}).items():
                votes[lang, resource, type_] += tf * share * weights[(lang, *feature)]
                total_weights[lang, resource, type_] += tf * weights[(lang, *feature)]
    return {
        key: float(round(votes[key] / total, 9))
        for key, total in total_weights.items()
        if total
    }


def build_adjacency(links) -> dict[tuple, set]:
    adjacency = defaultdict(set)
    for source, target in links:
        adjacency[source].add(target)
        adjacency[target].add(source)
    return dict(adjacency)


def edges_to_links(edges):
    return [
        ((lang, subject), (lang, object_))
        for lang, subject, _, object_ in drop_incomplete_records(edges)
    ]


def bfs_levels(adjacency, start):
    """Yield the sets of nodes at distance 0, 1, 2 and so on from `start`."""
    visited, frontier = {start}, {start}
    while frontier:
        yield frontier
        frontier = {
            neighbor for node in frontier for neighbor in adjacency[node]
        } - visited
        visited |= frontier


def find_components(links) -> list[set]:
    adjacency = build_adjacency(links)
    components = []
    visited = set()
    for node in adjacency:
        if node not in visited:
            components.append(set().union(*bfs_levels(adjacency, node)))
            visited |= components[-1]
    return components


def pagerank(edges, n_iterations: int = 20) -> dict[tuple, float]:
    links = edges_to_links(edges)
    nodes = set(build_adjacency(links))
    node_counts = Counter(lang for lang, _ in nodes)
    out_degrees = Counter(source for source, _ in links)
    ranks = {node: 1 / node_counts[node[0]] for node in nodes}
    for _ in range(n_iterations):
        contributions, dangling_mass = Counter(), Counter()
        for source, target in links:
            contributions[target] += ranks[source] / out_degrees[source]
        for node in nodes - set(out_degrees):
            dangling_mass[node[0]] += ranks[node]
        ranks = {
            node: (0.15 + 0.85 * dangling_mass[node[0]]) / node_counts[node[0]]
            + 0.85 * contributions[node]
            for node in nodes
        }
    return ranks
