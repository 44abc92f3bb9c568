"""Input table schemas. Source column names are matched case-insensitively."""

from collections.abc import Mapping

Schema = Mapping[str, str]

# Evidence scores of a protein link, ordered and spelled as in the source files.
LINK_SCORES = (
    "neighborhood",
    "neighborhood_transferred",
    "fusion",
    "cooccurence",
    "homology",
    "coexpression",
    "coexpression_transferred",
    "experiments",
    "experiments_transferred",
    "database",
    "database_transferred",
    "textmining",
    "textmining_transferred",
    "combined_score",
)

# Score columns of the four candidate scoring methods. Selection uses the first.
SCORERS = ("rf_score", "gprior_score", "toppgene_score", "mantis_probability")

# Candidate annotation columns passed through to the report, in report order.
ANNOTATIONS: Schema = {
    "locusname": "string",
    "rsid_lead_snp": "string",
    "source": "string",
    "type": "string",
    "cp_leadsnp": "string",
    "cps": "string",
    "mintrait": "string",
    "min_pvalue": "double",
    "gprior_score": "double",
    "toppgene_score": "double",
    "mantis_probability": "double",
    "gtex_signif_sexbias": "string",
}

# Report columns, in order, mapped to their headers in archived reports.
ARCHIVE_HEADINGS = {
    "loci": "Loci",
    "gene": "Gene",
    "rf_score": "RF Score",
    "training_score": "Training_Score",
    "locus_genes": "LocusGene(s)",
    "avgscore_per_locus": "AvgScore_Per_Locus",
    "sd_per_locus": "SD_Per_Locus",
    "upper_sd_threshold": "Upper_SD_Threshold",
    "direct_ppi_count": "direct_PPI_count",
    "secondary_ppi_count": "secondary_PPI_count",
    "avg_topgene_diff_per_locus": "Avg_TopGene_Diff_Per_Locus",
    "variance_per_locus": "Variance_Per_Locus",
    "iqr_per_locus": "IQR_Per_Locus",
    "locusname": "LocusName",
    "rsid_lead_snp": "rsID_LEAD_SNP",
    "source": "Source",
    "type": "Type",
    "cp_leadsnp": "CP_LEADSNP",
    "cps": "CPs",
    "mintrait": "minTRAIT",
    "min_pvalue": "min_pvalue",
    "gprior_score": "GPrior_Score",
    "toppgene_score": "ToppGene_Score",
    "mantis_probability": "Mantis_probability",
    "gtex_signif_sexbias": "GTEx_signif_sexbias",
}
LOCUS_STATISTICS = (
    "avgscore_per_locus",
    "sd_per_locus",
    "upper_sd_threshold",
    "avg_topgene_diff_per_locus",
    "variance_per_locus",
    "iqr_per_locus",
)

GENE_LIST: Schema = {"gene": "string"}
ALIASES: Schema = {"alias": "string", "protein_id": "string"}
LINKS: Schema = {
    "protein1": "string",
    "protein2": "string",
    **dict.fromkeys(LINK_SCORES, "int"),
}
SCORED_GENES: Schema = {
    "loci": "bigint",
    "gene": "string",
    "training_score": "double",
    "rf_score": "double",
    **ANNOTATIONS,
}
REPORT: Schema = {
    **dict.fromkeys(ARCHIVE_HEADINGS, "bigint"),
    **SCORED_GENES,
    **dict.fromkeys(LOCUS_STATISTICS, "double"),
    "locus_genes": "string",
}
INTERACTOR_LISTS: Schema = {"gene": "string", "interactors": "string"}
LINES: Schema = {"file_id": "bigint", "line_no": "bigint", "line": "string"}
LINK_REVISIONS: Schema = {
    "revision_id": "bigint",
    "protein1": "string",
    "protein2": "string",
    "coexpression": "int",
    "experiments": "int",
    "database": "int",
    "withdrawn": "boolean",
    "issued_at": "timestamp",
    "received_at": "timestamp",
}
SCORE_REVISIONS: Schema = {
    "revision_id": "bigint",
    "loci": "bigint",
    "gene": "string",
    "rf_score": "double",
    "issued_at": "timestamp",
    "received_at": "timestamp",
}


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )
