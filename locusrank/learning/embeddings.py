"""Low-dimensional gene embeddings in which genes that are close in the network have high cosine similarity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    signum,
    sqrt,
    try_divide,
    xxhash64,
)

from locusrank.graph.blocks import mixed_vectors
from locusrank.graph.messages import Graph
from locusrank.plans.scratch import materialize


def embed_genes(
    network: DataFrame, dimensions: int = 32, steps: int = 8, seed: int = 0
) -> DataFrame:
    """Return the ``degree`` and L2-normalized ``embedding`` of each gene in a materialized network.

    Computes a spectral embedding by power iteration (Lin and Cohen 2010). Vectors are initialized with random signs,
    and each step combines a gene's vector with its neighbours', preserving their shared components. Contributions are
    normalized by degree plus the mean degree, so neither hubs nor small components dominate the dimensions. All state
    is held in the gene rows, and the result is deterministic for a given network and seed.
    """
    names = [f"x{index}" for index in range(dimensions)]
    signs = [
        signum(xxhash64("gene", lit(seed), lit(name))).cast("byte") for name in names
    ]
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    scaled = [
        try_divide(get("vector", index), "length").cast("float")
        for index in range(dimensions)
    ]

    with Graph(network) as graph:
        mean_degree = graph.edge_count / max(graph.node_count, 1)
        with mixed_vectors(
            graph, signs, F.pow(col("degree") + mean_degree, -0.5), steps
        ) as vectors:
            with_norm = vectors.withColumn("length", norm)
            normalized = materialize(
                with_norm.select("gene", "degree", array(*scaled).alias("scaled"))
            )

    embedding = array(
        *(
            coalesce(get("scaled", index), lit(0.0).cast("float"))
            for index in range(dimensions)
        )
    )
    return normalized.select("gene", "degree", embedding.alias("embedding"))
