"""Connected components, and product identity: product codes linked through shared barcodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medbuy.functions import barcode
from medbuy.storage import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that `links`, a table of two columns, links to another one.

    `component` is the smallest node reachable. Links are rewired in turns until they form stars:
    first all larger neighbours of a node move to its smallest neighbour, then all smaller ones do.
    The number of turns grows with the logarithm of the longest chain, and a node with very many
    links never needs them in one place. Links are checkpointed each turn, so lineage stays short.
    Null nodes and links of a node to itself are left out.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    links = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    state = _fingerprint(links)
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
            links.select(F.col("low").alias("node"), F.col("high").alias("other")))
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        larger = both.join(least, "node").where(F.col("other") > F.col("node")).select(
            F.col("other").alias("high"), F.least("node", "least").alias("low")).distinct()
        first = larger.groupBy("high").agg(F.min("low").alias("least"))
        links = larger.join(first, "high").select(
            F.explode(F.array(F.struct("high", F.col("least").alias("low")), F.struct(F.col("low").alias("high"), F.col("least").alias("low")))).alias("link"),
        ).select("link.high", "link.low").where("high != low").distinct().checkpoint()
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low")), F.bit_xor(F.hash("low", "high"))).first())


def code_barcode_edges(sheet: DataFrame) -> DataFrame:
    """Distinct (ggrem_code, barcode) links; barcodes must be 13 ASCII digits after stripping."""
    return (
        sheet.select("ggrem_code", barcode(F.col("ean")).alias("bc"))
        .where(F.col("ggrem_code").isNotNull() & F.col("bc").isNotNull())
        .distinct()
    )


def product_identity_clusters(sheet: DataFrame) -> DataFrame:
    """One row per product code with its cluster id (smallest code), code and barcode counts."""
    edges = code_barcode_edges(sheet)
    leads = edges.groupBy("bc").agg(F.min("ggrem_code").alias("lead"))
    found = connected_components(edges.join(leads, "bc").select("ggrem_code", "lead"))
    codes = sheet.select("ggrem_code").where(F.col("ggrem_code").isNotNull()).distinct()
    labels = codes.join(found, codes["ggrem_code"] == found["node"], "left").select(
        "ggrem_code", F.coalesce("component", "ggrem_code").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("codes"))
    bcs = edges.join(labels, "ggrem_code").groupBy("label").agg(F.count_distinct("bc").alias("barcodes"))
    return (
        labels.join(sizes, "label").join(bcs, "label", "left")
        .select("ggrem_code", F.col("label").alias("cluster_id"), "codes",
                F.coalesce("barcodes", F.lit(0)).cast("long").alias("barcodes"))
    )
