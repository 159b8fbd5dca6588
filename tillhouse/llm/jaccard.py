"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Two sets can only be similar if their prefixes, the rarest few grams of each, overlap. Identical
sets are deduplicated, and each is assigned to a home block of bounded size that tends to co-locate
similar sets. A join on prefix grams finds the sets that must also probe another block. Each pair is
verified at most once, in the home block of the higher-ranked set.

A cluster of near duplicates may span any number of blocks, so components are found in two passes.
The first sends only one pilot probe (`scout`) per gram, which is enough to connect such a cluster.
The second ranks sets by component size and probes only higher-ranked sets, so members of a large
component are not replicated. Pairs are never materialized as rows, and no edge that could change a
component is missed.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.expressions import named_exprs
from tillhouse.llm.arrays import flatten_values, to_contiguous_array
from tillhouse.llm.set_filters import SetBlock
from tillhouse.llm.shingles import CHUNK_BYTES, build_ordered_sets
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import salted_join
from tillhouse.operators.ranking import weight_before
from tillhouse.session import materialize, materialize_result, releasing_shuffles

BLOCK_GRAMS = 500_000

# Fixed overhead per set, measured in grams, which bounds the number of sets in a block.
_SET_GRAMS = 64


class SimilarPairs(NamedTuple):
    """Similar pairs of distinct shingle sets, and the mapping from documents to sets.

    A set is identified by its smallest `doc_id`. `pairs` holds `doc_a` < `doc_b` and their
    `jaccard` similarity; `members` holds every `doc_id` with its set's `representative`.
    """

    pairs: DataFrame
    members: DataFrame


def find_near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_grams: int = BLOCK_GRAMS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and the near-duplicate `component_id` for each input row.

    A document's set holds its distinct shingles of `width` words, with A-Z lower-cased; a shorter
    text is one shingle. Two documents match if their Jaccard similarity is at least `percent`%, and
    `component_id` is the smallest `doc_id` in the connected component. Shingles are compared by
    56-bit fingerprints. `block_grams` and `chunk_bytes` affect partitioning, never the result.

    A text that is null or has no words matches nothing. Rows with a null or duplicate `doc_id` are
    matched as usual; `component_id` is null only if every id in the component is null.
    """
    with releasing_shuffles(docs.sparkSession):
        sets, home_blocks, postings = _prepare_similarity_join(
            docs, width, percent, block_grams, chunk_bytes
        )

        def merge_components(
            labelled: DataFrame, visits: DataFrame, among_residents: bool
        ) -> DataFrame:
            assignments = _seats(labelled, visits, among_residents, block_grams)
            merged = connected_components(
                _find_spanning_edges(assignments, sets, percent)
            )
            relabelled = salted_join(
                labelled, {("label",): merged.toDF("label", "merged")}
            )
            relabelled = relabelled.withColumn("label", F.coalesce("merged", "label"))
            return materialize(relabelled.drop("merged"), "labels")

        pilot_probes = postings.filter("block > first_block").selectExpr(
            "scout AS node", "block"
        )
        pilot_probes = materialize(pilot_probes.distinct(), "visits")
        labelled = _rank_by_component_size(
            merge_components(home_blocks, pilot_probes, among_residents=True),
            pilot_probes,
        )
        probes = _find_pending_probes(postings, labelled).join(
            pilot_probes, ["node", "block"], "left_anti"
        )
        if not (probes := materialize(probes, "visits")).isEmpty():
            labelled = merge_components(labelled, probes, among_residents=False)

    min_ids = labelled.groupBy("label").agg(*named_exprs(smallest_id="min(first_id)"))
    components = salted_join(labelled, {("label",): min_ids}).select(
        "digest", "smallest_id"
    )
    return salted_join(sets, {("digest",): components}).selectExpr(
        "doc_id", "n_shingles", "coalesce(smallest_id, doc_id) AS component_id"
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    block_grams: int = BLOCK_GRAMS,
    chunk_bytes: int = CHUNK_BYTES,
) -> SimilarPairs:
    """Return all matching pairs, as defined by `find_near_duplicate_components`.

    Exact duplicates are never expanded into pairs, but n distinct, mutually similar texts do
    produce n * (n - 1) / 2 pairs. Prefer components if only the clusters are needed. Pairs without
    two distinct ids, because of null or duplicate ids, are omitted.
    """
    with releasing_shuffles(docs.sparkSession):
        sets, home_blocks, postings = _prepare_similarity_join(
            docs, width, percent, block_grams, chunk_bytes
        )
        probes = materialize(_find_pending_probes(postings, home_blocks), "visits")

    def join_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, block = _build_set_block(pa.Table.from_batches(batches), percent)
        ids = to_contiguous_array(rows["first_id"])
        sizes = rows["n_shingles"].to_numpy()
        for row in np.flatnonzero(rows["probes"]):
            matches = block.verify(row, block.by_suffix(row, block.candidates(row)))
            jaccard = matches.found / (sizes[row] + sizes[matches.rows] - matches.found)
            pair_ids = ids.take(matches.rows), ids.take(np.full_like(matches.rows, row))
            yield pa.record_batch([*pair_ids, jaccard], ["a", "b", "jaccard"])

    blocks = _group_sets_by_block(_seats(home_blocks, probes, True, block_grams), sets)
    edges = blocks.applyInArrow(join_block, "a long, b long, jaccard double")
    members = salted_join(sets, {("digest",): home_blocks.select("digest", "first_id")})
    pairs = edges.selectExpr(
        "least(a, b) AS doc_a", "greatest(a, b) AS doc_b", "jaccard"
    )
    return SimilarPairs(
        pairs.filter("doc_a < doc_b"),
        members.selectExpr("doc_id", "coalesce(first_id, doc_id) AS representative"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest `doc_id` of each component, with all its columns.

    Each id is treated as one document: it is dropped if any of its rows is connected to a smaller
    id, and otherwise one of its rows is kept. Rows with a null id cannot be identified and are all
    kept. Of the intermediate tables, only the list of dropped or duplicate ids outlives this call.
    """

    def find_dropped_or_duplicate_ids() -> DataFrame:
        components = find_near_duplicate_components(docs, width, percent).filter(
            "doc_id IS NOT NULL"
        )
        flags = named_exprs(goes="min(component_id) < doc_id", repeats="count(*) > 1")
        return components.groupBy("doc_id").agg(*flags).filter("goes OR repeats")

    flagged_ids = materialize_result(
        docs.sparkSession, find_dropped_or_duplicate_ids, "duplicates"
    )
    rows = docs.select(F.struct("*").alias("row"), "doc_id")
    unflagged_docs = salted_join(
        rows, {("doc_id",): flagged_ids.select("doc_id")}, "anti"
    ).select("row.*")
    ids_to_deduplicate = flagged_ids.filter("NOT goes").select("doc_id")
    if ids_to_deduplicate.isEmpty():
        return unflagged_docs
    duplicates = salted_join(rows, {("doc_id",): ids_to_deduplicate}, "semi").groupBy(
        "doc_id"
    )
    return unflagged_docs.union(
        duplicates.agg(*named_exprs(row="min_by(row, xxhash64(string(row)))")).select(
            "row.*"
        )
    )


def _prepare_similarity_join(
    docs: DataFrame, width: int, percent: int, block_grams: int, chunk_bytes: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize all sets, the home blocks of those that may match, and cross-block postings."""
    if not 0 < percent <= 100 or width < 1:
        raise ValueError("percent must be from 1 to 100, and width at least 1")
    extra_columns = {
        "node": F.monotonically_increasing_id(),
        "n_grams": F.size("grams"),
    }
    sets = materialize(
        build_ordered_sets(docs, width, percent, chunk_bytes).withColumns(
            extra_columns
        ),
        "sets",
    )
    home_blocks = _assign_home_blocks(sets.filter("n_grams > 0"), percent, block_grams)
    initial_state = named_exprs(
        label="node", rank="block", scouted="CAST(NULL AS array<long>)"
    )
    labelled = home_blocks.drop("prefix", "size", "n_grams").select("*", *initial_state)
    return (
        sets,
        labelled,
        materialize(_build_cross_block_postings(home_blocks, percent), "postings"),
    )


def _assign_home_blocks(sets: DataFrame, percent: int, block_grams: int) -> DataFrame:
    """Return one `node` per distinct set, with its `block`, `prefix` and smallest id (`first_id`).

    Within a route, sets with the most shared grams sort first, as they make the best pilot probes.
    """
    distinct = sets.groupBy("digest", "route", "n_grams").agg(
        *named_exprs(
            node="min(node)", first_id="min(doc_id)", weight=f"n_grams + {_SET_GRAMS}"
        )
    )
    distinct = distinct.withColumn("negated", -F.col("n_grams"))
    assigned = weight_before(
        distinct, ["route", "negated", "node"], "weight"
    ).selectExpr(
        "node",
        "digest",
        "first_id",
        "weight",
        f"weight_before div {block_grams} AS block",
    )
    prefix = f"slice(grams, 1, int(n_grams - ({percent} * n_shingles + 99) div 100 + 1)) AS prefix"
    prefixes = sets.selectExpr("node", "n_shingles AS size", "n_grams", prefix)
    return materialize(assigned.join(prefixes, "node"), "homes")


def _build_cross_block_postings(home_blocks: DataFrame, percent: int) -> DataFrame:
    """Return postings (`node`, `block`) for each prefix `gram` that may match sets across blocks.

    Each includes the gram's `first_block` and `scout`, the pilot probe chosen from that block. The
    positional filter uses the number of remaining grams in a set to bound the size of any match
    for which this is the first common gram.
    """
    max_match_size = (
        f"({100 + percent}L * (n_grams - pos)) div {percent} - size AS reach"
    )
    postings = home_blocks.selectExpr("*", "posexplode(prefix) AS (pos, gram)")
    postings = postings.selectExpr("node", "block", "gram", "size", max_match_size)
    # Sets that can match others of their own size make better pilot probes.
    pilot_order = (
        "shiftright(xxhash64(gram, node), 2) + if(reach < size, shiftleft(1L, 62), 0)"
    )
    block_aggs = named_exprs(scout=f"min_by(node, {pilot_order})", smallest="min(size)")
    gram_aggs = named_exprs(
        first_block="min(block)",
        last_block="max(block)",
        scout="min_by(scout, block)",
        smallest="min(smallest)",
    )
    gram_stats = (
        postings.groupBy("gram", "block")
        .agg(*block_aggs)
        .groupBy("gram")
        .agg(*gram_aggs)
    )
    cross_block = salted_join(
        postings, {("gram",): gram_stats.filter("first_block < last_block")}, "inner"
    )
    return cross_block.filter("reach >= smallest").drop(
        "size", "reach", "smallest", "last_block"
    )


def _rank_by_component_size(labelled: DataFrame, pilot_probes: DataFrame) -> DataFrame:
    """Set `rank` to each set's component size, and record the blocks it has probed in `scouted`."""
    sizes = labelled.groupBy("label").agg(*named_exprs(rank="count(*)"))
    probed_blocks = pilot_probes.groupBy("node").agg(
        *named_exprs(scouted="collect_list(block)")
    )
    ranked = salted_join(
        labelled.drop("rank", "scouted"), {("label",): sizes, ("node",): probed_blocks}
    )
    return materialize(ranked, "labels")


def _find_pending_probes(postings: DataFrame, labelled: DataFrame) -> DataFrame:
    """Pair each `node` with the other blocks where a higher-ranked set shares one of its grams.

    Each gram's top-ranked sets are filtered out first to avoid joining them to their own blocks.
    """
    ranks = labelled.selectExpr("node", "struct(rank, label) AS standing")
    postings = materialize(
        postings.select("node", "block", "gram").join(ranks, "node"), "held"
    )
    block_max_ranks = postings.groupBy("gram", *named_exprs(target="block")).agg(
        *named_exprs(best="max(standing)")
    )
    gram_max_ranks = block_max_ranks.groupBy("gram").agg(*named_exprs(top="max(best)"))
    lower_ranked = materialize(
        salted_join(postings, {("gram",): gram_max_ranks}).filter("standing < top"),
        "lower",
    )
    probes = salted_join(lower_ranked, {("gram",): block_max_ranks}).filter(
        "standing < best AND block <> target"
    )
    return probes.selectExpr("node", "target AS block").distinct()


def _seats(
    labelled: DataFrame, visits: DataFrame, among_residents: bool, block_grams: int
) -> DataFrame:
    """Assign local sets and cross-block probes (`visits`) to (`block`, `lane`) groups.

    A block with many probes is replicated across salt buckets (`lane`) that split the probes.
    With `among_residents`, a block's local sets are also compared with each other.
    """
    columns = ("node", "label", "rank", "first_id", "home", "scouted", "block")
    labelled = labelled.withColumn("home", F.col("block"))
    probe_sets = visits.join(labelled.drop("block"), "node")
    bucket_counts = probe_sets.groupBy("block").agg(
        *named_exprs(lanes=f"ceil(sum(weight) / {2 * block_grams})")
    )
    bucket_counts = materialize(bucket_counts, "lanes")
    local_sets = (
        labelled.join(bucket_counts, "block", "left" if among_residents else "inner")
        .selectExpr(*columns, "explode(sequence(0, coalesce(lanes, 1) - 1)) AS lane")
        .selectExpr("*", "false AS visits", f"{among_residents} AND lane = 0 AS probes")
    )
    probe_columns = named_exprs(
        lane="pmod(xxhash64(node), lanes)", visits="true", probes="true"
    )
    return local_sets.unionByName(
        salted_join(probe_sets, {("block",): bucket_counts}).select(
            *columns, *probe_columns
        )
    )


def _group_sets_by_block(assignments: DataFrame, sets: DataFrame) -> GroupedData:
    grams = sets.filter("n_grams > 0").select("node", "n_shingles", "grams")
    return assignments.join(grams, "node").groupBy("block", "lane")


def _build_set_block(rows: pa.Table, percent: int) -> tuple[pa.Table, SetBlock]:
    """Return one block's rows, sorted with local sets first, and the `SetBlock` built from them."""
    rows = rows.sort_by(
        [(name, "ascending") for name in ("visits", "n_shingles", "node")]
    )
    sizes = rows["n_shingles"].to_numpy()
    local_count = np.sum(~rows["visits"].to_numpy())
    return rows, SetBlock(sizes, *flatten_values(rows["grams"]), local_count, percent)


def _find_spanning_edges(
    assignments: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return edges (`a`, `b`) between labels that span the components found in each block."""

    def join_block(table: pa.Table) -> pa.Table:
        rows, block = _build_set_block(table, percent)
        labels, ranks, home_blocks, is_cross_block = (
            rows[name].to_numpy() for name in ("label", "rank", "home", "visits")
        )
        pilots_by_block = defaultdict(list)
        for row, blocks in enumerate(rows["scouted"].to_pylist()):
            for probed_block in blocks or ():
                pilots_by_block[probed_block].append(row)

        def needs_verification(row: int, candidates: np.ndarray) -> np.ndarray:
            """Limit a cross-block probe to higher-ranked sets that have not probed its block."""
            if not is_cross_block[row]:
                return np.ones(len(candidates), bool)
            is_higher_ranked = (
                ranks[candidates] + (labels[candidates] > labels[row]) > ranks[row]
            )
            return is_higher_ranked & ~np.isin(
                candidates, pilots_by_block[home_blocks[row]]
            )

        merged = block.merge_linked(
            labels, np.flatnonzero(rows["probes"]), needs_verification
        )
        old_labels, first_indices = np.unique(labels, return_index=True)
        return pa.table({"a": old_labels, "b": merged[first_indices]}).filter(
            old_labels != merged[first_indices]
        )

    return _group_sets_by_block(assignments, sets).applyInArrow(
        join_block, "a long, b long"
    )
