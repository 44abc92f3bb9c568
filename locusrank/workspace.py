"""Common tables for queries on a data folder, each derived at most once."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from locusrank.operators import network, proximity, selection
from locusrank.operators.mapping import map_identifiers, filter_links_by_species
from locusrank.plans.scratch import materialize
from locusrank.rules import INTENDED, Rules
from locusrank.sources.folder import DataFolder


class Workspace(DataFolder):
    """A data folder with its mapping, network, known genes and selections.

    There are two sources of neighbours: ``network`` is built from the protein links, and ``listed_network`` is
    parsed from the supplied interactor list file.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: Rules = INTENDED
    ) -> None:
        super().__init__(spark, folder)
        self.rules = rules

    @cached_property
    def mapping(self) -> DataFrame:
        return map_identifiers(self.genes, self.aliases, self.rules)

    @cached_property
    def species_links(self) -> DataFrame:
        return filter_links_by_species(self.links, self.rules)

    @cached_property
    def network(self) -> DataFrame:
        return materialize(
            network.build_network(self.species_links, self.mapping, self.rules)
        )

    @cached_property
    def listed_network(self) -> DataFrame:
        return network.from_adjacency_lists(self.lists)

    @cached_property
    def known(self) -> DataFrame:
        return proximity.known_genes(self.scored, self.rules)

    @cached_property
    def counts(self) -> DataFrame:
        return proximity.count_neighbours(self.network, self.known)

    @cached_property
    def listed_counts(self) -> DataFrame:
        return proximity.count_neighbours(self.listed_network, self.known)

    def candidates(self, *columns: str) -> DataFrame:
        """Return the locus, gene and model score of each candidate, plus any additional ``columns``."""
        selected_cols = dict.fromkeys([*selection.LOCUS_GENE_KEY, "rf_score", *columns])
        return selection.distinct_candidates(self.scored).select(*selected_cols)

    def contenders(self) -> DataFrame:
        return selection.find_contenders(self.candidates(), self.rules)

    def decisions(self, *columns: str) -> DataFrame:
        """Run gene selection using the network built from the protein links."""
        return selection.select_genes(
            self.candidates(*columns), self.counts, self.rules
        )

    def listed_decisions(self, *columns: str) -> DataFrame:
        """Run gene selection using the network parsed from the interactor list file."""
        return selection.select_genes(
            self.candidates(*columns), self.listed_counts, self.rules
        )
