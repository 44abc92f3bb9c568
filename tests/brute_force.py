"""Brute-force reference implementations of the computations that have no SQL definition."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import count

import numpy as np
import pandas as pd


def breadth_first_search(neighbours, start):
    """Return the distance and number of shortest paths from ``start`` to each reachable gene."""
    distance = {start: 0}
    path_counts = defaultdict(int, {start: 1})
    queue = [start]
    for gene in queue:
        for neighbour in neighbours.get(gene, ()):
            if neighbour not in distance:
                distance[neighbour] = distance[gene] + 1
                queue.append(neighbour)
            if distance[neighbour] == distance[gene] + 1:
                path_counts[neighbour] += path_counts[gene]
    return distance, path_counts


def betweenness(neighbours, known):
    bfs_results = {
        gene: breadth_first_search(neighbours, gene)
        for gene in known
        if gene in neighbours
    }
    centrality = dict.fromkeys(neighbours, 0.0)
    for source, (distance, path_counts) in bfs_results.items():
        dependency = defaultdict(float)
        for gene in reversed(distance):
            for neighbour in neighbours[gene]:
                if distance[neighbour] == distance[gene] - 1:
                    dependency[neighbour] += (
                        path_counts[neighbour]
                        / path_counts[gene]
                        * ((gene in bfs_results) + dependency[gene])
                    )
            if gene != source:
                centrality[gene] += dependency[gene] / 2
    return centrality


def path_strengths(edge_strengths, known):
    max_strengths = dict.fromkeys(known, math.inf)
    while True:
        previous = dict(max_strengths)
        for (gene, neighbour), strength in edge_strengths.items():
            if neighbour in max_strengths:
                max_strengths[gene] = max(
                    max_strengths.get(gene, 0), min(strength, max_strengths[neighbour])
                )
        if max_strengths == previous:
            return max_strengths


def core_numbers(neighbours):
    remaining = {
        gene: adjacent - {gene}
        for gene, adjacent in neighbours.items()
        if adjacent - {gene}
    }
    cores, k = {}, 0
    while remaining:
        low_degree_genes = [
            gene for gene, adjacent in remaining.items() if len(adjacent) <= k
        ]
        k += not low_degree_genes
        for gene in low_degree_genes:
            cores[gene] = k
            for neighbour in remaining.pop(gene):
                remaining[neighbour].discard(gene)
    return cores


def propagate(neighbours, known, iterations=150):
    scores = dict.fromkeys(neighbours, 0.0)
    for _ in range(iterations):
        scores = {
            gene: 0.5 * (gene in known)
            + 0.5
            * sum(
                scores[neighbour] / len(neighbours[neighbour]) for neighbour in adjacent
            )
            for gene, adjacent in neighbours.items()
        }
    return scores


def modularity(neighbours, membership):
    edges = [
        (gene, neighbour)
        for gene, adjacent in neighbours.items()
        for neighbour in adjacent - {gene}
    ]
    volume = pd.Series([membership[gene] for gene, _ in edges]).value_counts(
        normalize=True
    )
    return (
        np.mean(
            [membership[gene] == membership[neighbour] for gene, neighbour in edges]
        )
        - (volume**2).sum()
    )


def louvain(neighbours):
    """Assign genes to modules, moving one node at a time at each level until modularity stops improving."""
    weights = {
        gene: dict.fromkeys(sorted(neighbours[gene]), 1) for gene in sorted(neighbours)
    }
    membership, total_degree = {gene: gene for gene in weights}, sum(
        map(len, weights.values())
    )
    while True:
        module, degree = {node: node for node in weights}, {
            node: sum(edges.values()) for node, edges in weights.items()
        }
        module_volume, previous = dict(degree), None
        while module != previous:
            previous = dict(module)
            for node, edges in weights.items():
                module_volume[module[node]] -= degree[node]
                weight_by_module = defaultdict(int, {module[node]: 0})
                for neighbour in edges:
                    weight_by_module[module[neighbour]] += edges[neighbour] * (
                        neighbour != node
                    )
                module[node] = max(
                    weight_by_module,
                    key=lambda m: weight_by_module[m] * total_degree
                    - module_volume[m] * degree[node],
                )
                module_volume[module[node]] += degree[node]
        if len(set(module.values())) == len(module):
            return membership
        merged_weights = defaultdict(lambda: defaultdict(int))
        for node, edges in weights.items():
            for neighbour in edges:
                merged_weights[module[node]][module[neighbour]] += edges[neighbour]
        membership, weights = {
            gene: module[node] for gene, node in membership.items()
        }, merged_weights


def hypergeometric_tail(hits, draws, successes, population) -> float:
    outcomes = range(hits, min(draws, successes) + 1)
    combinations = sum(
        math.comb(successes, k) * math.comb(population - successes, draws - k)
        for k in outcomes
    )
    return combinations / math.comb(population, draws)


def pool(scores, multiplier=1):
    """Return a locus's tier and the indexes of the scores in its pool, using exact arithmetic."""
    if len(scores) == 1:
        return 1, [0]
    exact_scores = {
        index: Fraction(f"{score:.9f}")
        for index, score in enumerate(scores)
        if score is not None
    }
    if not exact_scores:
        return None, []
    mean = sum(exact_scores.values()) / len(exact_scores)
    above_mean = [index for index, score in exact_scores.items() if score > mean]
    variance = sum((score - mean) ** 2 for score in exact_scores.values()) / max(
        len(exact_scores) - 1, 1
    )
    outliers = [
        index
        for index in above_mean
        if (exact_scores[index] - mean) ** 2 > Fraction(str(multiplier)) ** 2 * variance
    ]
    if outliers:
        return 1, outliers
    return (
        (2, above_mean)
        if len(above_mean) == 1
        else (3, [index for index, score in exact_scores.items() if score >= mean])
    )


def counts(genes, neighbours, known):
    neighbours_of_known = {
        neighbour for gene in known for neighbour in neighbours.get(gene, ())
    }
    adjacency = {gene: neighbours.get(gene, ()) for gene in genes}
    return {
        gene: (
            sum(node in known and node is not None for node in adjacent),
            sum(node in neighbours_of_known for node in adjacent),
        )
        for gene, adjacent in adjacency.items()
    }


def best(genes, counts_by_gene):
    max_counts = max(counts_by_gene[gene] for gene in genes)
    return {gene for gene in genes if counts_by_gene[gene] == max_counts}


def occurrences(text, words) -> int:
    pattern = "|".join(re.escape(word) for word in sorted(words) if word)
    return len(re.findall(pattern, text)) if pattern else 0


def concatenate_neighbour_lists(ordered_edges):
    """Concatenate each gene's incoming and outgoing neighbour strings, then split the result into a set of tokens."""
    adjacency = defaultdict(lambda: ([], []))
    for source, target in ordered_edges:
        adjacency[target][0].append(source)
        adjacency[source][1].append(target)
    serialized = {
        gene: [", ".join(adjacent).replace("NA,", "") or "NA" for adjacent in lists]
        for gene, lists in adjacency.items()
    }
    return {
        gene: set(",".join(lists).split(", ")) for gene, lists in serialized.items()
    }


def check_joint_choice(options, neighbours, rows):
    """Assert that each locus's choice is optimal given the others. ``options`` lists its genes, best first."""

    def compute_support(assignment):
        selection_counts = Counter(assignment.values())
        adjacency = {
            gene: neighbours.get(gene, set()) - {gene}
            for genes in options.values()
            for gene in genes
        }
        total_support = {
            gene: sum(selection_counts[neighbour] for neighbour in adjacent)
            for gene, adjacent in adjacency.items()
        }
        return {
            (locus, gene): total_support[gene] - (assignment[locus] in adjacency[gene])
            for locus in options
            for gene in options[locus]
        }

    assert sorted(row.loci for row in rows) == sorted(options)
    support = compute_support({row.loci: row.gene for row in rows})
    for row in rows:
        assert row.gene == max(
            options[row.loci], key=lambda gene: support[row.loci, gene]
        )
        assert (row.option_count, row.support) == (
            len(options[row.loci]),
            support[row.loci, row.gene],
        )
    top_ranked = {locus: genes[0] for locus, genes in options.items()}
    assert sum(row.support for row in rows) >= sum(
        map(compute_support(top_ranked).get, top_ranked.items())
    )


def grow_known_set(pools, neighbours, known):
    members = {gene: (0, None) for gene in known}
    for iteration in count(1):
        current_counts = counts(
            {gene for genes in pools.values() for gene in genes}, neighbours, members
        )
        new_members = {}
        for locus, genes in sorted(pools.items()):
            winner, *ties = best(genes, current_counts)
            if not ties and winner is not None and winner not in members:
                new_members.setdefault(winner, (iteration, locus))
        if not new_members:
            return members
        members |= new_members


def isotonic(totals, hits):
    """Compute the non-decreasing least-squares fit (isotonic regression) using the max-min formula."""
    totals = np.cumsum([0, *totals])
    hits = np.cumsum([0, *hits])
    fit = np.zeros(len(totals) - 1)
    for start in range(len(fit)):
        means = (hits[start + 1 :] - hits[start]) / (
            totals[start + 1 :] - totals[start]
        )
        fit[start:] = np.maximum(fit[start:], np.minimum.accumulate(means[::-1])[::-1])
    return fit.tolist()


def auc(values, labels) -> float:
    labels = np.asarray(labels, dtype=bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = pd.Series(list(values)).rank().to_numpy()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / positives / negatives
