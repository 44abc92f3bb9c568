"""Configuration that controls what a run computes."""

from dataclasses import dataclass

CHANNELS = ("coexpression", "experiments", "database")


class RulesError(ValueError):
    """Raised when the rules are invalid or not supported by the job."""


@dataclass(frozen=True)
class Rules:
    """Settings for deriving neighbours from links, counts from neighbours, and tiers from scores.

    Attributes:
        species: Taxonomy ID that prefixes the protein IDs.
        channels: The link scores that count as evidence.
        min_strength: Minimum strength for a link to be included. ``None`` includes every link with any evidence.
        known_label: The ``training_score`` that marks a known disease gene.
        sd_multiplier: A score is an outlier if it exceeds the locus mean plus this many standard deviations.
        score_column: Name or 1-based position of the model score column in a scored table.
        locus_column: Name of the locus column in a scored table.
        gene_column: Name of the gene column in a scored table.
        renamed_columns: (canonical name, source name) pairs for the label and annotation columns of a scored table.
        optional_annotations: Allow a scored table to omit the label and any annotation, which then default to null.
        archive_headings: Use legacy column headers in the report, such as ``AvgScore_Per_Locus``.

    Each of the remaining flags re-enables one legacy bug, so that older results can be reproduced:

        glued_lists: Concatenate and split lists as plain strings, which merges and duplicates some symbols.
        file_order: Within each first protein, order concatenated lists by link file line instead of by second protein.
        substring_matches: The direct count matches known symbols as substrings of longer ones.
        null_matches: Two genes that both lack a list count as sharing a neighbour.
        count_repeats: A gene's secondary count is multiplied by its number of scored rows.
    """

    species: int = 9606
    channels: tuple[str, ...] = CHANNELS
    min_strength: int | None = 150
    known_label: float = 1.0
    sd_multiplier: float = 1.0
    score_column: int | str = 4
    locus_column: str = "loci"
    gene_column: str = "gene"
    renamed_columns: tuple[tuple[str, str], ...] = ()
    optional_annotations: bool = False
    archive_headings: bool = False
    glued_lists: bool = False
    file_order: bool = False
    substring_matches: bool = False
    null_matches: bool = False
    count_repeats: bool = False

    def __post_init__(self) -> None:
        if not self.channels:
            raise RulesError("at least one evidence channel is needed")
        if self.sd_multiplier < 0:
            raise RulesError(
                f"sd_multiplier must not be negative, got {self.sd_multiplier}"
            )
        if self.file_order and not self.glued_lists:
            raise RulesError("only glued lists can follow the order of the link file")

    @property
    def network_settings(self) -> tuple:
        """The settings that the neighbour lists depend on."""
        return (
            self.species,
            self.channels,
            self.min_strength,
            self.glued_lists,
            self.file_order,
        )

    @property
    def scored_settings(self) -> tuple:
        """The settings for reading a scored table: score column, canonical-to-source names and optional annotations."""
        column_mapping = {
            "loci": self.locus_column,
            "gene": self.gene_column,
            **dict(self.renamed_columns),
        }
        return self.score_column, column_mapping, self.optional_annotations

    @property
    def counts_from_text(self) -> bool:
        """Whether the counts depend on the string form of the lists rather than on neighbour pairs alone."""
        return (
            self.glued_lists
            or self.substring_matches
            or self.null_matches
            or self.count_repeats
        )

    def require_whole_symbols(self) -> None:
        """Validate the rules for jobs that operate only on neighbour pairs."""
        if self.counts_from_text:
            raise RulesError(
                "this job cannot reproduce the flaws of handling lists as text"
            )

    def require_revisable_links(self) -> None:
        """Validate the rules for jobs that apply link revisions to neighbour pairs."""
        self.require_whole_symbols()
        if not set(self.channels) <= set(CHANNELS):
            raise RulesError(f"revisions carry only {', '.join(CHANNELS)}")


INTENDED = Rules()
AS_WRITTEN = Rules(
    min_strength=None,
    glued_lists=True,
    substring_matches=True,
    null_matches=True,
    count_repeats=True,
)
