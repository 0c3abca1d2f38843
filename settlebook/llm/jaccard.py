"""An exact Jaccard similarity join over word n-gram sets, using vertical partitioning.

The method follows Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data
Analytics" (ICDE 2017). N-grams are ordered globally, rarest first, and partitioned into fragments,
which splits every set into segments. The overlap of two sets is counted per fragment, and the
partial counts are summed per pair.

Prefix and positional filters prune the candidates: starting at their first shared n-gram, both sets
must have enough n-grams left to reach the threshold. Common lines and passages sort last, so they
generate no candidate pairs.

Text is lowercased and split on whitespace. A text with fewer than ``n`` words has one shingle. Null
or blank text has none and matches nothing. Texts are never truncated. Every row is a separate
document, so repeated rows are duplicates of each other. Other columns are ignored, and empty input
returns empty results.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    least,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from settlebook.cluster.scratch import ScratchDir, spill
from settlebook.llm.identity import assign_row_ids, select_original_rows
from settlebook.llm.shingles import (
    with_shingle_stats,
    log_frequency,
    build_shared_bundles,
)
from settlebook.scaling.components import connected_components
from settlebook.scaling.skew import salted_join

# Sets that share a shingle bundle are compared in tiles of about this many sets per side.
_TILE = 256


def find_similar_pairs(
    docs: DataFrame, n: int = 5, threshold_pct: int = 75, n_fragments: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and the document-to-set mapping.

    Two sets match if their Jaccard similarity is at least ``threshold_pct`` percent. Pairs are
    ``(first_set, second_set, overlap, similarity)``, and the mapping is ``(doc_id, n_shingles,
    set_id)``. If ids are unique, ``set_id`` is the set's smallest ``doc_id``; it is null for the
    empty set. The pair count is quadratic in cluster size, which ``cluster_near_duplicates`` avoids.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        join = _VerticalJoin(
            assign_row_ids(docs), n, threshold_pct, n_fragments, scratch
        )
        tiled_singletons = join.tiled(join.prefixes.withColumn("star", col("member")))
        pairs = join.links_between_stars(tiled_singletons).select(
            least("member", "partner").alias("first_set"),
            greatest("member", "partner").alias("second_set"),
            "overlap",
            (col("overlap") / (col("sizes") - col("overlap"))).alias("similarity"),
        )
        membership = salted_join(
            join.sets, join.classes, ["set_digest"], "left"
        ).select("doc_id", "n_shingles", col("member").alias("set_id"))
        return spill(pairs), spill(membership)


def cluster_near_duplicates(
    docs: DataFrame, n: int = 5, threshold_pct: int = 75, n_fragments: int = 4
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, component_size)`` for every row.

    ``component_id`` is the smallest id in the row's connected component of the
    ``find_similar_pairs`` graph. It is null only if every id in the component is null.

    Each set is first compared with a hub, its most representative candidate match. This groups near
    duplicates into a star cluster with one comparison per set. Remaining sets in large bundles are
    retried against new hubs, and then all candidate pairs across stars are compared. The components
    are exact, without enumerating the pairs within a star.
    """
    return _find_components(assign_row_ids(docs), n, threshold_pct, n_fragments).drop(
        "row", "first_row"
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold_pct: int = 75, n_fragments: int = 4
) -> DataFrame:
    """Keep the smallest-id row of each ``cluster_near_duplicates`` component, with all columns."""
    indexed_docs = assign_row_ids(docs)
    components = _find_components(indexed_docs, n, threshold_pct, n_fragments)
    return select_original_rows(
        indexed_docs, components.filter(col("row") == col("first_row"))
    )


def _find_components(
    indexed_docs: DataFrame, n: int, threshold_pct: int, n_fragments: int
) -> DataFrame:
    with ScratchDir(indexed_docs.sparkSession) as scratch:
        join = _VerticalJoin(indexed_docs, n, threshold_pct, n_fragments, scratch)
        stars, tiled_prefixes = _build_star_clusters(join, scratch)
        cross_star_edges = join.links_between_stars(tiled_prefixes)
        roots = connected_components(
            cross_star_edges.select("star", "partner_star")
        ).toDF("star", "root")
        distinct_sets = scratch.spill(_with_star_id(join.classes, stars))
        distinct_sets = salted_join(distinct_sets, roots, ["star"], "left")
        distinct_sets = scratch.spill(
            distinct_sets.withColumn("root", coalesce("root", "star"))
        )
        components = distinct_sets.groupBy("root").agg(
            F.min("member").alias("first_row"),
            F.min("first_id").alias("component_id"),
            F.sum("copies").alias("component_size"),
        )
        set_components = salted_join(distinct_sets, scratch.spill(components), ["root"])
        return spill(
            salted_join(join.sets, set_components, ["set_digest"], "left").select(
                "row",
                coalesce("first_row", "row").alias("first_row"),
                "doc_id",
                "n_shingles",
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("component_size", lit(1)).alias("component_size"),
            )
        )


def _build_star_clusters(
    join: _VerticalJoin, scratch: ScratchDir
) -> tuple[DataFrame, DataFrame]:
    """Return ``(member, star)`` for sets known to be connected, and the prefixes tiled by star.

    Sets outside their bundle's largest star are retried against hubs sampled from among themselves,
    as long as tiling still replicates rows to several cells on average and replication keeps falling.
    """
    stars = scratch.spill(join.links_to_hubs(join.prefixes))
    prev_n_replicas = math.inf
    for attempt in count():
        tiled_prefixes = join.tiled(scratch.spill(_with_star_id(join.prefixes, stars)))
        extra_cells = when(col("can_be_smaller"), col("last_cell") - col("first_cell"))
        n_entries, n_replicas = tiled_prefixes.agg(
            F.count("*"), zeroifnull(F.sum(extra_cells))
        ).first()
        if not n_entries < n_replicas < 0.9 * prev_n_replicas:
            return stars, tiled_prefixes
        hub_candidates = tiled_prefixes.filter("cell >= 0").withColumn(
            "typical", xxhash64("member", lit(attempt))
        )
        edges = stars.union(join.links_to_hubs(hub_candidates))
        stars = connected_components(edges).toDF("member", "star")
        prev_n_replicas = n_replicas


def _with_star_id(members: DataFrame, stars: DataFrame) -> DataFrame:
    return members.join(stars, "member", "left").withColumn(
        "star", coalesce("star", "member")
    )


class _VerticalJoin:
    """Holds the materialised intermediate tables of one similarity join.

    Identical sets form an equivalence class whose ``member`` is its smallest row id.
    """

    def __init__(
        self,
        indexed_docs: DataFrame,
        n: int,
        threshold_pct: int,
        n_fragments: int,
        scratch: ScratchDir,
    ):
        if not 0 < threshold_pct <= 100:
            raise ValueError("percent must be above 0 and at most 100")
        self._percent = threshold_pct
        self._scratch = scratch
        shingle_stats = scratch.spill(
            with_shingle_stats(indexed_docs, n).drop("text", "original")
        )
        self.sets = shingle_stats.drop("sample")
        self.classes = scratch.spill(
            self.sets.filter(col("n_shingles") > 0)
            .groupBy("set_digest", col("n_shingles").alias("size"))
            .agg(
                F.min("row").alias("member"),
                F.min("doc_id").alias("first_id"),
                F.count("*").alias("copies"),
            )
        )
        ordered_bundles = scratch.spill(
            self._in_global_order(build_shared_bundles(indexed_docs, shingle_stats, n))
        )
        self.prefixes = ordered_bundles.filter(
            100 * col("rest") >= threshold_pct * col("size")
        ).drop("weight")
        self._segments = scratch.spill(_segments(ordered_bundles, n_fragments))

    def _in_global_order(self, bundles: DataFrame) -> DataFrame:
        """Return the bundles of sets with enough shared shingles to reach the threshold.

        ``rest`` is the set's shingle count from that bundle onwards in the global order.
        """
        set_window = Window.partitionBy("member")
        weight = col("weight")
        size = col("size")
        metrics = {
            "shared": F.sum(weight).over(set_window),
            "typical": F.sum(weight * log_frequency(col("bundle"))).over(set_window)
            / size,
            "rest": F.sum(weight).over(set_window.orderBy(desc("bundle"))),
        }
        return (
            bundles.join(self.classes.select("member", "size"), "member")
            .withColumns(metrics)
            .filter(100 * col("shared") >= self._percent * size)
            .drop("shared")
        )

    def _suffices(self, overlap: Column, sizes: Column) -> Column:
        return 100 * overlap >= self._percent * (sizes - overlap)

    def _within_reach(self, candidates: DataFrame) -> DataFrame:
        """Keep pairs that could reach the threshold if this is their first shared bundle."""
        max_overlap = least("rest", "other.rest")
        return candidates.withColumns(
            {"partner": col("other.member"), "sizes": col("size") + col("other.size")}
        ).filter(self._suffices(max_overlap, col("sizes")))

    def links_to_hubs(self, prefixes: DataFrame) -> DataFrame:
        """Return ``(member, star)`` for sets that match their most representative candidate hub."""
        hub = F.max(struct("typical", "member", "size", "rest")).alias("other")
        bundle_hubs = self._scratch.spill(prefixes.groupBy("bundle").agg(hub))
        candidates = (
            self._within_reach(salted_join(prefixes, bundle_hubs, ["bundle"]))
            .groupBy("member")
            .agg(F.max(struct("other.typical", "partner", "sizes")).alias("hub"))
            .select("member", "hub.partner", "hub.sizes")
        )
        edges = self._links(candidates.filter(col("member") != col("partner")))
        return edges.select("member", col("partner").alias("star"))

    def links_between_stars(self, tiled_prefixes: DataFrame) -> DataFrame:
        """Return all matching pairs of sets that belong to different stars."""
        target_cell = explode(sequence("first_cell", "last_cell"))
        smaller_sets = tiled_prefixes.filter("can_be_smaller").select(
            "bundle",
            "cell",
            target_cell.alias("other_cell"),
            "member",
            "size",
            "rest",
            "star",
        )
        larger_sets = tiled_prefixes.select(
            "bundle",
            col("cell").alias("other_cell"),
            struct("member", "size", "rest", "star").alias("other"),
            target_cell.alias("own_cell"),
        ).withColumnRenamed("own_cell", "cell")
        candidates = smaller_sets.join(
            larger_sets, ["bundle", "cell", "other_cell"]
        ).filter(
            (col("star") != col("other.star"))
            & (struct("size", "member") < struct("other.size", "other.member"))
        )
        pairs = self._within_reach(candidates).select(
            "member",
            "partner",
            "sizes",
            "star",
            col("other.star").alias("partner_star"),
        )
        return self._links(pairs.distinct())

    def tiled(self, prefixes: DataFrame) -> DataFrame:
        """Hash each bundle's sets into cells and add the range of cells to compare each set with.

        The bundle's largest star uses the negative cells, which are never compared with each other.
        Bundles whose sets all belong to one star are dropped.
        """
        bundle_stats = self._scratch.spill(
            prefixes.groupBy("bundle", "star")
            .count()
            .groupBy("bundle")
            .agg(
                F.max(struct("count", "star"))["star"].alias("main_star"),
                ceil(F.max("count") / _TILE).alias("main_cells"),
                ceil((F.sum("count") - F.max("count")) / _TILE).alias("other_cells"),
            )
            .filter(col("other_cells") > 0)
        )
        in_main_star = col("star") == col("main_star")
        salt = xxhash64("member")
        main_cell = -1 - pmod(salt, "main_cells")
        other_cell = pmod(salt, "other_cells")
        cell_columns = {
            "cell": when(in_main_star, main_cell).otherwise(other_cell),
            "first_cell": when(in_main_star, 0).otherwise(-col("main_cells")),
            "last_cell": col("other_cells") - 1,
            # The smaller set of a pair needs enough remaining shingles to match an equal-sized set.
            "can_be_smaller": self._suffices(col("rest"), 2 * col("size")),
        }
        tiled_prefixes = salted_join(prefixes, bundle_stats, ["bundle"]).withColumns(
            cell_columns
        )
        return self._scratch.spill(
            tiled_prefixes.select(*prefixes.columns, *cell_columns)
        )

    def _links(self, pairs: DataFrame) -> DataFrame:
        """Sum each pair's overlap across fragments and keep the pairs that meet the threshold."""
        member_segments = self._segments.toDF("member", "fragment", "own")
        partner_segments = self._segments.toDF("partner", "fragment", "others")
        pairs_with_segments = salted_join(
            self._scratch.spill(pairs), member_segments, ["member"]
        )
        shared_weights = map_zip_with(
            "own",
            "others",
            lambda _, left, right: when(left == right, left).otherwise(0),
        )
        fragment_overlap = aggregate(
            map_values(shared_weights), lit(0).cast("long"), lambda acc, x: acc + x
        )
        return (
            salted_join(
                pairs_with_segments,
                partner_segments,
                ["partner", "fragment"],
                salt_by=["member"],
            )
            .groupBy(*pairs.columns)
            .agg(F.sum(fragment_overlap).alias("overlap"))
            .filter(self._suffices(col("overlap"), col("sizes")))
        )


def _segments(ordered_bundles: DataFrame, n_fragments: int) -> DataFrame:
    """Range-partition the bundles into fragments of roughly equal size.

    Returns ``(member, fragment, weights)``, where ``weights`` maps each bundle to its weight.
    """
    quantiles = [i / n_fragments for i in range(1, n_fragments)]
    pivots = (
        ordered_bundles.approxQuantile("bundle", quantiles, 0.01) if quantiles else []
    )
    fragment = sum(
        ((col("bundle") > int(pivot)).cast("int") for pivot in pivots), lit(0)
    )
    return ordered_bundles.groupBy("member", fragment.alias("fragment")).agg(
        map_from_entries(collect_list(struct("bundle", "weight"))).alias("weights")
    )
