SELECT gene, neighbour,
       CAST(row_number() OVER (PARTITION BY gene ORDER BY strength DESC, neighbour) AS INTEGER) AS neighbour_rank,
       strength
FROM ($gene_network) WHERE gene <> neighbour QUALIFY neighbour_rank <= 10
