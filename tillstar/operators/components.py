"""Connected supplier entities: raw supplier ids and exact names linked by
product rows.

The graph is bipartite (raw id -- name, one edge per distinct pair). Labels
are propagated as minima: each name takes the smallest label of its ids, each
id the smallest label of its names and then that label's own label, until
nothing changes; the label is then the smallest raw id of the component. Taking
over the label's label lets long chains end after few rounds. Each round is checkpointed to the
session's checkpoint folder so the lineage stays short however many rounds the
graph needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _name_labels(edges: DataFrame, id_labels: DataFrame) -> DataFrame:
    return edges.join(id_labels, "raw_id").groupBy("supplier_name").agg(
        F.min("label").alias("label"))


def supplier_entity_components(raw_products: DataFrame) -> DataFrame:
    """One row per exact supplier name: ``entity_id`` (smallest raw id of its
    component) and the numbers of names and raw ids in the component."""
    edges = (raw_products
             .filter(F.col("supplier_id").isNotNull() & F.col("supplier_name").isNotNull())
             .select(F.col("supplier_id").alias("raw_id"), "supplier_name").distinct()
             .checkpoint())
    id_labels = edges.select("raw_id").distinct().withColumn("label", F.col("raw_id"))
    while True:
        name_labels = _name_labels(edges, id_labels)
        nearest = (edges.join(name_labels, "supplier_name").groupBy("raw_id")
                   .agg(F.min("label").alias("label")))
        onward = nearest.select(F.col("raw_id").alias("label"), F.col("label").alias("_next"))
        new_labels = (nearest.join(onward, "label")
                      .select("raw_id", F.col("_next").alias("label")).checkpoint())
        changed = (new_labels.join(id_labels.withColumnRenamed("label", "_old"), "raw_id")
                   .filter(F.col("label") != F.col("_old")).limit(1).count())
        id_labels = new_labels
        if changed == 0:
            break
    name_labels = _name_labels(edges, id_labels)
    names_per = name_labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_names"))
    ids_per = id_labels.groupBy("label").agg(F.count(F.lit(1)).alias("entity_ids"))
    return (name_labels.join(names_per, "label").join(ids_per, "label")
            .select("supplier_name", F.col("label").cast("long").alias("entity_id"),
                    F.col("entity_names").cast("long"), F.col("entity_ids").cast("long")))
