"""Detect spelling variants of the same property, person or category."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import most_frequent, all_not_null
from cuadre.functions.money import cast_decimals_to_double, total_or_zero
from cuadre.operators.components import connected_components
from cuadre.operators.joins import lookup_join
from cuadre.operators.near_text import one_edit_edges
from cuadre.runtime import materialize

_TAG_KEYS = ["libro_id", "clave"]


def tag_value_clusters(ledger: DataFrame, min_length: int = 5) -> DataFrame:
    """Cluster similar tag values and map each to its cluster's most frequent (``canonical``) spelling.

    Within a book and tag key, values match if they differ only in case or by a single edit. An edit inserts,
    deletes or substitutes one character, and only applies to values of at least ``min_length`` characters
    with identical digits, so "Casa 1" and "Casa 2" do not match. Clustering is transitive.
    """
    tag_values = (
        ledger.filter(all_not_null("clave", "valor"))
        .groupBy(*_TAG_KEYS, "valor")
        .agg(F.count("*").alias("n_rows"))
    )
    tag_values = materialize(
        tag_values.withColumn("node", F.monotonically_increasing_id()), "tag-values"
    )
    tag_values = tag_values.withColumn("text", F.lower("valor"))
    spellings = tag_values.groupBy(*_TAG_KEYS, "text").agg(F.min("node").alias("node"))

    digits = F.regexp_replace("text", "[^0-9]+", "")
    candidates = spellings.filter(F.length("text") >= min_length).withColumn(
        "digits", digits
    )
    components = connected_components(
        one_edit_edges(candidates, [*_TAG_KEYS, "digits"])
    )
    assignments = spellings.join(components, "node", "left").select(
        *_TAG_KEYS, "text", F.coalesce("parent", "node").alias("root")
    )

    members = lookup_join(tag_values, assignments, [*_TAG_KEYS, "text"])
    clusters = members.groupBy("root").agg(
        most_frequent("valor", "n_rows").alias("canonical"),
        F.count("*").alias("cluster_size"),
    )
    return lookup_join(members, clusters, ["root"]).select(
        *_TAG_KEYS, "valor", "n_rows", "canonical", "cluster_size"
    )


def category_spellings(ledger: DataFrame) -> DataFrame:
    """Find each book's categories that differ from the canonical spelling only in case, accents or surrounding spaces.

    Reports match categories exactly, so wages recorded under "salario" are excluded from hourly pay. The
    ``canonical`` spelling is the most frequent one across all books.
    """
    category_stats = (
        ledger.filter(all_not_null("categoria"))
        .groupBy("libro_id", "categoria")
        .agg(
            F.count("*").alias("n_rows"), total_or_zero("importe_soles").alias("soles")
        )
    )
    collated_key = F.collate(F.trim("categoria"), "UNICODE_CI_AI").alias("folded")
    global_counts = category_stats.groupBy("categoria").agg(
        F.sum("n_rows").alias("n_rows")
    )
    canonical = global_counts.groupBy(collated_key).agg(
        most_frequent("categoria", "n_rows").alias("canonical")
    )
    variants = lookup_join(
        category_stats.select("*", collated_key), canonical, ["folded"]
    ).filter(F.col("categoria") != F.col("canonical"))
    return cast_decimals_to_double(
        variants.select("libro_id", "categoria", "canonical", "n_rows", "soles")
    )
