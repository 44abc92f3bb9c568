"""Expected results for each query on a given data folder."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from locusrank.catalogue import all_queries
from locusrank.definitions import has_sql_definition, load_sql_definition
from locusrank.rules import CHANNELS
from locusrank.sources.schemas import (
    ARCHIVE_HEADINGS,
    LINK_SCORES,
    LOCUS_STATISTICS,
    SCORERS,
)
from tests import brute_force
from tests.support import assert_same_rows, connect

QUERIES = all_queries()


class QueryResultValidator:
    """Validates query results against the query's SQL definition, falling back to the method of the same name."""

    def __init__(self, spark, folder) -> None:
        self.spark, self.folder = spark, folder
        self.database = connect(folder)

    def check(self, name: str, columns: list[str], rows: list) -> None:
        if has_sql_definition(name):
            expected = self.database.sql(load_sql_definition(name))
            assert columns == expected.columns
            assert_same_rows(rows, expected.fetchall())
        else:
            getattr(self, name)(rows)

    def select(self, columns: str, definition: str, clauses: str = "") -> list[tuple]:
        return self.database.sql(
            f"SELECT {columns} FROM ({load_sql_definition(definition)}) {clauses}"
        ).fetchall()

    def sets(self, definition: str) -> dict[str, set]:
        return {
            gene: set(neighbours)
            for gene, neighbours in self.select(
                "gene, list(neighbour)", definition, "GROUP BY gene"
            )
        }

    @cached_property
    def neighbours(self) -> dict[str, set]:
        return self.sets("gene_network")

    @cached_property
    def others(self) -> dict[str, set]:
        return {
            gene: neighbours - {gene}
            for gene, neighbours in self.neighbours.items()
            if neighbours - {gene}
        }

    @cached_property
    def known(self) -> set[str]:
        return {gene for (gene,) in self.select("gene", "known_genes")}

    @cached_property
    def best_scores(self) -> pd.DataFrame:
        max_exprs = ", ".join(f"max({name})" for name in SCORERS)
        rows = self.select(
            f"gene, {max_exprs}",
            "finite_scored_genes",
            "WHERE gene IS NOT NULL GROUP BY gene",
        )
        return (
            pd.DataFrame(rows, columns=["gene", *SCORERS])
            .set_index("gene")
            .astype(float)
        )

    def hops_to_known_gene(self, rows):
        nearest = {}
        for source in self.known & self.neighbours.keys():
            for gene, hops in brute_force.breadth_first_search(self.neighbours, source)[
                0
            ].items():
                nearest[gene] = min(nearest.get(gene, (math.inf,)), (hops, source))
        assert_same_rows(
            rows, [(gene, *nearest.get(gene, (None, None))) for gene in self.neighbours]
        )

    def strongest_path_to_known(self, rows):
        edge_strengths = {
            (a, b): strength
            for a, b, strength in self.select(
                "gene, neighbour, strength", "gene_network"
            )
        }
        path_strengths = brute_force.path_strengths(edge_strengths, self.known)
        expected = [
            (
                gene,
                path_strengths.get(gene),
                max(
                    (
                        edge_strengths[gene, neighbour]
                        for neighbour in neighbours & self.known
                    ),
                    default=None,
                ),
            )
            for gene, neighbours in self.neighbours.items()
            if gene not in self.known
        ]
        assert_same_rows(rows, expected)

    def network_components(self, rows):
        expected = {}
        for (gene,) in sorted(self.select("gene", "map_gene_identifiers")):
            if gene not in expected:
                members = brute_force.breadth_first_search(self.neighbours, gene)[
                    0
                ].keys()
                expected |= dict.fromkeys(
                    members, (gene, len(members), len(members & self.known))
                )
        assert_same_rows(
            rows, [(gene, *component) for gene, component in expected.items()]
        )

    def gene_core_numbers(self, rows):
        core_numbers = brute_force.core_numbers(self.neighbours)
        assert_same_rows(
            rows,
            [
                (gene, len(neighbours), core_numbers[gene])
                for gene, neighbours in self.others.items()
            ],
        )

    def known_gene_propagation(self, rows):
        scores = brute_force.propagate(self.neighbours, self.known)
        assert_same_rows(
            rows,
            [
                (gene, gene in self.known, len(self.neighbours[gene]), scores[gene])
                for gene in scores
            ],
        )

    def known_neighbour_enrichment(self, rows):
        n_genes = len(self.others)
        known = self.known & self.others.keys()
        results = []
        for gene, neighbours in self.others.items():
            n_other_known = len(known) - (gene in known)
            hits = len(neighbours & known)
            p_value = brute_force.hypergeometric_tail(
                hits, len(neighbours), n_other_known, n_genes - 1
            )
            results.append(
                (
                    gene,
                    len(neighbours),
                    hits,
                    len(neighbours) * n_other_known / (n_genes - 1),
                    p_value,
                )
            )
        sorted_p_values = sorted(result[-1] for result in results)
        scaled_p_values = {
            p: p * n_genes / bisect_right(sorted_p_values, p) for p in sorted_p_values
        }
        assert_same_rows(
            rows,
            [
                (*result, min(q for p, q in scaled_p_values.items() if p >= result[-1]))
                for result in results
            ],
        )

    def approx_two_hop_reach(self, rows):
        assert_same_rows(
            [row[:2] for row in rows],
            [(gene, len(neighbours)) for gene, neighbours in self.neighbours.items()],
        )
        for row in rows:
            one_hop = self.neighbours[row.gene]
            reachable = one_hop.union(
                {row.gene}, *(self.neighbours[neighbour] for neighbour in one_hop)
            )
            assert row.reach_estimate == pytest.approx(len(reachable), rel=0.06)
            assert row.known_reach_estimate == pytest.approx(
                len(reachable & self.known), rel=0.06
            )

    def similar_neighbourhood_pairs(self, rows):
        neighbourhoods = sorted(
            (gene, neighbours)
            for gene, neighbours in self.neighbours.items()
            if len(neighbours) >= 3
        )
        expected = [
            (
                a,
                b,
                len(neighbours_a & neighbours_b),
                len(neighbours_a & neighbours_b) / len(neighbours_a | neighbours_b),
            )
            for index, (a, neighbours_a) in enumerate(neighbourhoods)
            for b, neighbours_b in neighbourhoods[index + 1 :]
            if len(neighbours_a & neighbours_b) >= 3
            and 2 * len(neighbours_a & neighbours_b) >= len(neighbours_a | neighbours_b)
        ]
        assert_same_rows(rows, expected)

    def gene_betweenness(self, rows):
        exact = brute_force.betweenness(self.neighbours, self.known)
        if not any(row.standard_error for row in rows):
            assert_same_rows(
                [(row.gene, row.betweenness) for row in rows], exact.items()
            )
            return
        assert sum(abs(row.betweenness - exact[row.gene]) for row in rows) < 2 * sum(
            row.standard_error for row in rows
        )
        estimate, exact = pd.Series(
            {row.gene: row.betweenness for row in rows}
        ), pd.Series(exact)
        assert sorted(estimate.index) == sorted(exact.index) and len(rows) == len(exact)
        assert estimate.sum() == pytest.approx(exact.sum(), rel=0.2)
        assert estimate.idxmax() == exact.idxmax()
        assert (
            len(estimate.nlargest(50).index.intersection(exact.nlargest(50).index))
            >= 40
        )
        assert estimate.rank().corr(exact.rank()) > 0.85
        assert not estimate[exact == 0].any()

    def network_modules(self, rows):
        module_by_gene = {row.gene: row.module for row in rows}
        winners = {
            gene for (gene,) in self.select("gene", "linked_decisions", "WHERE wins")
        }
        genes_by_module = defaultdict(set)
        expected = []
        n_known = len(self.known & module_by_gene.keys())
        for gene in self.neighbours:
            genes_by_module[module_by_gene[gene]].add(gene)
        for genes in genes_by_module.values():
            edge_counts = Counter(
                neighbour in genes
                for gene in genes
                for neighbour in self.others.get(gene, ())
            )
            counts = (
                len(genes),
                len(genes & self.known),
                len(genes & winners),
                edge_counts[True] // 2,
                edge_counts[False],
            )
            p_value = brute_force.hypergeometric_tail(
                counts[1], len(genes), n_known, len(module_by_gene)
            )
            expected += [
                (
                    gene,
                    min(genes),
                    gene in self.known,
                    gene in winners,
                    *counts,
                    p_value,
                )
                for gene in genes
            ]
        assert_same_rows(rows, expected)
        for genes in genes_by_module.values():
            distances, _ = brute_force.breadth_first_search(
                {gene: self.neighbours[gene] & genes for gene in genes}, min(genes)
            )
            assert distances.keys() == genes
        if rows:
            baseline = brute_force.modularity(
                self.neighbours, brute_force.louvain(self.others)
            )
            assert brute_force.modularity(
                self.neighbours, module_by_gene
            ) > baseline - (0.005 if len(rows) > 1000 else 0.02)

    def gene_embeddings(self, rows):
        assert_same_rows(
            [row[:2] for row in rows],
            [(gene, len(neighbours)) for gene, neighbours in self.neighbours.items()],
        )
        if rows:
            vectors = {row.gene: np.array(row.embedding) for row in rows}
            assert np.allclose(
                np.linalg.norm(list(vectors.values()), axis=1), 1, atol=1e-5
            )
            edge_scores = [
                vectors[gene] @ vectors[neighbour]
                for gene, neighbours in self.others.items()
                for neighbour in neighbours
            ]
            rng, genes = random.Random(0), sorted(vectors)
            random_scores = [
                vectors[rng.choice(genes)] @ vectors[rng.choice(genes)]
                for _ in edge_scores
            ]
            assert (
                brute_force.auc(
                    edge_scores + random_scores,
                    [True] * len(edge_scores) + [False] * len(edge_scores),
                )
                > 0.75
            )

    def growing_known_set(self, rows):
        pools = self.select(
            "loci, list(gene)",
            "listed_decisions",
            "WHERE in_pool AND loci IS NOT NULL GROUP BY loci",
        )
        expanded_genes = brute_force.grow_known_set(
            dict(pools), self.sets("listed_network"), self.known
        )
        assert_same_rows(
            rows, [(gene, *entry) for gene, entry in expanded_genes.items()]
        )

    def joint_gene_choice(self, rows):
        clauses = "WHERE in_pool AND loci IS NOT NULL AND gene IS NOT NULL GROUP BY ALL ORDER BY 4 DESC, gene"
        candidates, tiers = defaultdict(list), {}
        for locus, tier, gene, _ in self.select(
            "loci, tier, gene, max(rf_score)", "listed_decisions", clauses
        ):
            tiers[locus] = tier
            candidates[locus].append(gene)
        assert {row.loci: row.tier for row in rows} == tiers
        brute_force.check_joint_choice(candidates, self.neighbours, rows)

    def reconcile_archived_report(self, rows):
        rows_by_key = defaultdict(lambda: ([], []))
        for side, report in enumerate(
            ["selection_report_as_written", "rescored_report"]
        ):
            for row in self.select("*", report):
                row = [None if value in ("", "NA") else value for value in row]
                rows_by_key[row[0], row[1]][side].append(row)

        def is_subset(name, values, other_values):
            approx_candidates = [
                other
                for other in other_values
                if other is not None and name in LOCUS_STATISTICS
            ]
            return all(
                a in other_values
                or a is not None
                and any(abs(a - b) <= 1e-9 for b in approx_candidates)
                for a in values
            )

        expected = []
        for key, (archived, current) in rows_by_key.items():
            columns = zip(ARCHIVE_HEADINGS.items(), zip(*archived), zip(*current))
            changed_columns = [
                heading
                for (name, heading), a, b in columns
                if not is_subset(name, a, b) & is_subset(name, b, a)
            ]
            status = (
                "only_current"
                if not archived
                else (
                    "only_archived"
                    if not current
                    else "differs" if changed_columns else "same"
                )
            )
            expected.append((*key, status, changed_columns))
        assert_same_rows(rows, expected)

    def flaw_winner_changes(self, rows):
        row_counts = dict(
            self.select("gene, count(*)", "finite_scored_genes", "GROUP BY gene")
        )
        no_cutoff_neighbours = defaultdict(set)
        for a, b in self.select("gene1, gene2", "gene_edges", "WHERE has_evidence"):
            no_cutoff_neighbours[a].add(b)
            no_cutoff_neighbours[b].add(a)
        confident_edges = self.select(
            "gene1, gene2",
            "gene_edges",
            "WHERE confident ORDER BY protein1, protein2, 1, 2",
        )
        neighbours_or_null = {
            gene: self.neighbours.get(gene, [None]) for gene in row_counts
        }
        labelled_genes = {
            gene
            for (gene,) in self.select(
                "gene", "finite_scored_genes", "WHERE training_score = 1"
            )
        }

        baseline_counts = brute_force.counts(row_counts, self.neighbours, self.known)
        neighbour_strings = {
            gene: ", ".join(sorted(self.neighbours.get(gene, ())))
            for gene in row_counts
        }
        counts_by_flaw = {
            "no_cutoff": brute_force.counts(
                row_counts, no_cutoff_neighbours, self.known
            ),
            "glued_lists": brute_force.counts(
                row_counts,
                brute_force.concatenate_neighbour_lists(confident_edges),
                self.known,
            ),
            "substring_matches": {
                g: (
                    brute_force.occurrences(neighbour_strings[g], self.known),
                    baseline_counts[g][1],
                )
                for g in row_counts
            },
            "null_matches": brute_force.counts(
                row_counts, neighbours_or_null, labelled_genes
            ),
            "count_repeats": {
                gene: (direct, secondary * row_counts[gene])
                for gene, (direct, secondary) in baseline_counts.items()
            },
        }
        pools = self.select(
            "loci, tier, list(gene)", "linked_decisions", "WHERE in_pool GROUP BY ALL"
        )
        expected = []
        for locus, tier, genes in pools:
            before = brute_force.best(genes, baseline_counts)
            for flaw, counts in counts_by_flaw.items():
                after = brute_force.best(genes, counts)
                expected += [
                    (flaw, locus, gene, "gained", tier) for gene in after - before
                ]
                expected += [
                    (flaw, locus, gene, "lost", tier) for gene in before - after
                ]
        assert_same_rows(rows, expected)

    def winner_connectivity_test(self, rows):
        clauses = (
            "WHERE loci IS NOT NULL AND gene IS NOT NULL GROUP BY ALL ORDER BY ALL"
        )
        candidates = self.select(
            "loci, gene, bool_or(wins)", "linked_decisions", clauses
        )
        indexes_by_locus = defaultdict(list)
        indexes_by_gene = defaultdict(list)
        for index, (locus, gene, _) in enumerate(candidates):
            indexes_by_locus[locus].append(index)
            indexes_by_gene[gene].append(index)
        pairs = [
            (a, b)
            for a, (locus, gene, _) in enumerate(candidates)
            for neighbour in self.others.get(gene, ())
            for b in indexes_by_gene[neighbour]
            if locus < candidates[b][0]
        ]
        a, b = np.array(pairs, dtype=int).reshape(-1, 2).T
        is_winner = np.array([candidate[2] for candidate in candidates], dtype=bool)
        win_probability = np.zeros(len(candidates))
        permutations = np.zeros((3000, len(candidates)), dtype=bool)
        rng = np.random.default_rng(0)
        for indexes in indexes_by_locus.values():
            win_probability[indexes] = is_winner[indexes].mean()
            permutations[:, indexes] = rng.permuted(
                np.tile(is_winner[indexes], (len(permutations), 1)), axis=1
            )
        observed = int((is_winner[a] & is_winner[b]).sum())
        null_distribution = (permutations[:, a] & permutations[:, b]).sum(axis=1)

        (row,) = rows
        assert_same_rows(
            [row[:3]], [(observed, float(win_probability[a] @ win_probability[b]), 200)]
        )
        assert abs(row.random_mean - row.expected) <= 0.3 * null_distribution.std()
        assert row.p_value == pytest.approx(
            (null_distribution >= observed).mean(), abs=0.12
        )

    def approx_score_quantiles(self, rows):
        scores_by_key = {
            (trait, scorer): sorted(scores)
            for scorer in SCORERS
            for trait, scores in self.select(
                f"mintrait, list({scorer})",
                "distinct_candidates",
                f"WHERE {scorer} IS NOT NULL GROUP BY 1",
            )
        }
        expected = [
            (*key, percentile, len(scores))
            for key, scores in scores_by_key.items()
            for percentile in (5, 25, 50, 75, 95, 99)
        ]
        assert_same_rows([row[:4] for row in rows], expected)
        for trait, scorer, percentile, n_scores, estimate in rows:
            sorted_scores = scores_by_key[trait, scorer]
            tolerance = n_scores / 2000 + 1
            min_rank = bisect_left(sorted_scores, estimate) + 1
            max_rank = bisect_right(sorted_scores, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= n_scores * percentile / 100
                <= max_rank + tolerance
            )

    def approx_hub_proteins(self, rows):
        links = self.database.sql(
            "SELECT protein1, protein2 FROM protein_links"
        ).fetchall()
        endpoint_counts = Counter(endpoint for link in links for endpoint in link)
        total = endpoint_counts.total()
        reported_proteins = {row.protein_id for row in rows}
        assert len(reported_proteins) == len(rows)
        assert {
            protein
            for protein, count in endpoint_counts.items()
            if count >= 0.0005 * total
        } <= reported_proteins
        for protein, estimate, reported_total in rows:
            assert (
                reported_total == total and endpoint_counts[protein] >= 0.0004 * total
            )
            assert abs(estimate - endpoint_counts[protein]) <= 0.00005 * total

    def calibrate_scores(self, rows):
        scores = self.best_scores["rf_score"].dropna()
        counts_by_score = (
            pd.Series(scores.index.isin(self.known), dtype=int)
            .groupby(scores.to_numpy())
            .agg(["size", "sum"])
        )
        columns = (
            counts_by_score.index.tolist(),
            counts_by_score["size"].tolist(),
            counts_by_score["sum"].tolist(),
        )
        assert_same_rows(rows, zip(*columns, brute_force.isotonic(*columns[1:])))

    def known_gene_classifier(self, rows):
        assert_same_rows(
            [row[:2] for row in rows],
            [(gene, gene in self.known) for gene in self.best_scores.index],
        )
        assert all(0 <= row.probability <= 1 for row in rows)
        if len(self.known) >= 100:
            result = (
                _folded(rows)
                .set_index("gene")
                .assign(baseline=self.best_scores.mean(axis=1))
            )
            assert result.probability.mean() == pytest.approx(
                result.known.mean(), rel=0.1
            )
            result = result.dropna()
            baseline_auc = brute_force.auc(result.baseline, result.known)
            assert (
                brute_force.auc(result.probability, result.known)
                >= baseline_auc - 0.025
            )

    def impute_missing_scores(self, rows):
        observed_scores = self.best_scores["rf_score"]
        expected = [
            (gene, None if math.isnan(score) else score, math.isnan(score))
            for gene, score in observed_scores.items()
        ]
        assert_same_rows([row[:3] for row in rows], expected)
        assert all(math.isfinite(row.predicted_score) for row in rows)
        if observed_scores.count() >= 1000:
            result = _folded(rows).set_index("gene").dropna()
            predictors = self.best_scores.loc[result.index, list(SCORERS[1:])]
            predictors = predictors.fillna(predictors.mean()).assign(intercept=1.0)
            baseline_sse = np.linalg.lstsq(predictors, result.rf_score)[1][0]
            assert (
                (result.predicted_score - result.rf_score) ** 2
            ).sum() <= 1.03**2 * baseline_sse

    def imputed_winner_changes(self, rows):
        imputed_df = QUERIES["impute_missing_scores"](
            self.spark, str(self.folder)
        ).where("imputed")
        self.database.register(
            "stand_ins", imputed_df.select("gene", "predicted_score").toArrow()
        )
        imputed_winners = self.database.sql(
            f"""WITH candidates AS (SELECT loci, gene, coalesce(rf_score, predicted_score) AS rf_score
                                    FROM ({load_sql_definition("distinct_candidates")}) LEFT JOIN stand_ins USING (gene)),
                     counts AS ({load_sql_definition("listed_counts")})
                SELECT loci, gene, tier FROM ({load_sql_definition("winning_places")})"""
        ).fetchall()
        before = {
            (locus, gene): tier
            for locus, gene, tier in self.select("loci, gene, tier", "locus_winners")
        }
        after = {(locus, gene): tier for locus, gene, tier in imputed_winners}
        gained = [(*key, "gained", after[key]) for key in after.keys() - before.keys()]
        assert_same_rows(
            rows,
            gained
            + [(*key, "lost", before[key]) for key in before.keys() - after.keys()],
        )

    def predict_link_support(self, rows):
        unused_channel_sum = " + ".join(
            f"coalesce(max({name}), 0)"
            for name in LINK_SCORES[:-1]
            if name not in CHANNELS
        )
        pairs = self.database.sql(
            f"""SELECT least(protein1, protein2), greatest(protein1, protein2),
                       bool_or(coexpression + experiments + database IS NOT NULL
                               AND greatest(coexpression, experiments, database) >= 150), {unused_channel_sum}
                FROM protein_links GROUP BY ALL ORDER BY ALL"""
        ).fetchall()
        assert_same_rows([row[:3] for row in rows], [pair[:3] for pair in pairs])
        assert all(0 <= row.probability <= 1 for row in rows)
        if len(rows) >= 2000:
            result = _folded(sorted(rows))
            assert result.probability.mean() == pytest.approx(
                result.supported.mean(), abs=0.02
            )
            baseline_auc = brute_force.auc(
                [pair[3] for pair in pairs], result.supported
            )
            assert (
                brute_force.auc(result.probability, result.supported)
                >= baseline_auc - 0.02
            )


def _folded(rows) -> pd.DataFrame:
    result = pd.DataFrame([row.asDict() for row in rows])
    fold_fractions = result.fold.value_counts(normalize=True)
    assert (
        sorted(fold_fractions.index) == list(range(5))
        and fold_fractions.between(0.1, 0.3).all()
    )
    return result
