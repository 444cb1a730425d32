"""Patient identity clusters in the visit log.

A patient appears under several spellings of name and birth year and under several card
numbers. Every visit row with a card links its name node to its card node; the connected
components of these links are the clusters of records that refer to the same patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.operators.components import connected_components
from wardline.operators.dedupe import drop_copies
from wardline.sources.tables import Tables


def _name_part(c: Column) -> Column:
    return F.upper(F.trim(F.coalesce(c, F.lit(""))))


def name_node(last: Column, first: Column, middle: Column, birth_year: Column) -> Column:
    """``LAST FIRST MIDDLE|year``: parts trimmed and upper-cased, nulls as empty text."""
    year = F.coalesce(birth_year.cast("string"), F.lit(""))
    parts = F.concat_ws(" ", _name_part(last), _name_part(first), _name_part(middle))
    return F.concat(parts, F.lit("|"), year)


def identity_nodes(visits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (``kind:text`` ids) and name-card links of the visit log, copies once."""
    rows = drop_copies(visits.select("file_name", "row_no", "last_name", "first_name", "middle_name",
                                     "birth_year", "mkab_number"))
    keyed = rows.select(
        F.concat(F.lit("name:"), name_node(F.col("last_name"), F.col("first_name"), F.col("middle_name"),
                                           F.col("birth_year"))).alias("name_id"),
        F.when(F.col("mkab_number").isNotNull(), F.concat(F.lit("card:"), F.col("mkab_number"))).alias("card_id"),
    )
    nodes = keyed.select(F.col("name_id").alias("node")).unionByName(
        keyed.where(F.col("card_id").isNotNull()).select(F.col("card_id").alias("node"))
    ).distinct()
    links = keyed.where(F.col("card_id").isNotNull()).select(
        F.col("name_id").alias("x"), F.col("card_id").alias("y")
    ).distinct()
    return nodes, links


def identity_clusters_frame(visits: DataFrame) -> DataFrame:
    nodes, links = identity_nodes(visits)
    components = connected_components(nodes, links)
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substring(node, instr(node, ':') + 1)").alias("node"),
        F.col("component").alias("cluster"),
        "size",
    )


def patient_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Visit-log name keys and card numbers grouped into same-patient clusters."""
    return identity_clusters_frame(Tables(spark, folder).visits)
