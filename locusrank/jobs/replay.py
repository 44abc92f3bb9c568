"""Job that reproduces the legacy interactor list file for each raw link file."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, sort_array, substring_index, when

from locusrank.functions.lists import split_items
from locusrank.operators.mapping import map_identifiers
from locusrank.operators.network import materialize_mapping
from locusrank.operators.text_lists import glued_lists
from locusrank.plans.scratch import materialize, temporary_tables
from locusrank.rules import AS_WRITTEN
from locusrank.sources import deliveries, readers, writers


def replay_deliveries(
    spark: SparkSession,
    gene_list: str,
    aliases: str,
    link_files: str,
    output: str,
    species: int = AS_WRITTEN.species,
) -> DataFrame:
    """Rebuild the legacy interactor lists for each raw link file, preserving its line order.

    Concatenating lists as text merges adjacent symbols, so line order can change a list's contents.
    ``order_effect`` compares each list with the one built from the same links sorted by protein: ``none``,
    ``reordered`` or ``changed``. Writes the comparison to the ``order_effects`` table, and each delivery's list file to
    its own partition under ``replayed_interactors``. All files are processed together, with ``file_id`` as an extra key.
    """
    rules = replace(AS_WRITTEN, species=species)
    mapping = map_identifiers(
        readers.read_gene_list(spark, gene_list),
        readers.read_aliases(spark, aliases),
        rules,
    )
    with temporary_tables():
        (mapping, _), lines = materialize_mapping(mapping), deliveries.read_lines(
            spark, link_files
        )
        links = deliveries.get_valid_records(
            materialize(deliveries.parse_link_lines(lines)), "file_id", "line_no"
        )
        file_order_lists = glued_lists(
            links, mapping, replace(rules, file_order=True), by=["file_id"]
        )
        protein_order_lists = glued_lists(
            links, mapping, rules, by=["file_id"]
        ).withColumnRenamed("interactors", "sorted")
        comparison = file_order_lists.join(
            protein_order_lists, ["file_id", "gene"]
        ).withColumn("order_effect", _classify_order_effect())
        lists = writers.write_table(
            comparison.drop("sorted"), f"{output}/order_effects"
        )

        file_id = col("file_id").cast("string")
        partition_col = writers.partition_dir_name(
            file_id, shown=substring_index(file_id, "/", -1)
        ).alias("delivery")
        all_partitions = lines.select("file_id").distinct().select(partition_col)
        writers.write_list_partitions(
            lists.select("*", partition_col),
            all_partitions,
            f"{output}/replayed_interactors",
        )
    return lists


def _classify_order_effect() -> Column:
    file_order_list = col("interactors")
    protein_order_list = col("sorted")
    has_same_items = sort_array(split_items(file_order_list)) == sort_array(
        split_items(protein_order_list)
    )
    return (
        when(file_order_list == protein_order_list, "none")
        .when(has_same_items, "reordered")
        .otherwise("changed")
    )
