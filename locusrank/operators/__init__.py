"""DataFrame transformations that derive each locus's top-ranked genes from genes, links and scores."""
