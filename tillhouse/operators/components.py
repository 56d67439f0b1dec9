"""Connected components by graph contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each pass
maps every node to a representative: the minimum of itself and its neighbours under some ordering.
The first passes use the nodes' natural order, which resolves stars and other shallow components
immediately. Later passes use a random order, which shrinks any graph by a constant factor. So even
a long chain takes a logarithmic number of passes, each cheaper than the last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialise

_ORDERED_PASSES = 4


def connected_components(
    nodes: DataFrame, edges: DataFrame, node_col: str
) -> DataFrame:
    """Add ``component`` to ``nodes``: the minimum node id in each node's connected component."""
    return with_component(nodes, label_components(edges), node_col)


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Add ``component`` from a ``label_components`` result. Isolated nodes use their own id."""
    labelled = skew_join(
        df, components.withColumnRenamed("node", node_col), [node_col], "left"
    )
    return labelled.withColumn("component", F.coalesce("component", node_col))


def label_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    ``edges`` has two columns and is treated as undirected.
    """
    edges = materialise(_deduplicate_edges(edges.toDF("a", "b")))
    mappings = []
    while not edges.isEmpty():
        mapping = materialise(_select_representatives(edges, len(mappings)))
        mappings.append(mapping)
        edges = materialise(
            _deduplicate_edges(
                _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
            )
        )
    if not mappings:
        return edges.toDF("node", "component")

    # Compose the mappings in reverse so that each is joined only once, and with a smaller table.
    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        labels = materialise(_relabel_nodes(mapping, "component", labels))
    return labels if len(mappings) <= _ORDERED_PASSES else _relabel_by_min_node(labels)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, pass_index: int) -> DataFrame:
    """Map each node in ``edges`` to the minimum of itself and its neighbours in a pass's order."""

    def sort_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(pass_index), column).alias("hash"),
            F.col(column).alias("node"),
        )

    if pass_index < _ORDERED_PASSES:
        representative = F.min("a")
    else:
        representative = F.min(F.least(sort_key("a"), sort_key("b")))["node"]
    endpoints = edges.withColumn("node", F.explode(F.array("a", "b")))
    return endpoints.groupBy("node").agg(representative.alias("component"))


def _relabel_nodes(pairs: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives from ``mapping``."""
    joined = skew_join(
        pairs, mapping.toDF(column, "leader"), [column], "left", spread_by=pairs.columns
    )
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def _relabel_by_min_node(labels: DataFrame) -> DataFrame:
    return materialise(
        _relabel_nodes(
            labels, "component", labels.groupBy("component").agg(F.min("node"))
        )
    )
