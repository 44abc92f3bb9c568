SELECT DISTINCT gene, neighbour FROM ($list_mentions)
