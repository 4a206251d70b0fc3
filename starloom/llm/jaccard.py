"""Cluster near-duplicate documents by exact Jaccard similarity of word shingles, using a grouped prefix join.

The join follows Bouros, Ge and Mamoulis, "Spatio-textual similarity joins" (2012). With shingles sorted by ascending
frequency, two similar sets must share one of their first few shingles (the prefix). Sets with the same prefix and size
form a group, and group pairs are filtered before their members are paired and verified.

Only connected components are needed, so the join runs in two passes to avoid all-pairs comparison in large clusters.
The first compares each group with one representative set per prefix shingle, which is linear and connects most of a
cluster. The second checks all remaining candidates that aren't yet connected, tiling skewed shingles and groups.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.decisions import apply_decisions
from starloom.llm.documents import keyed_texts, materialize
from starloom.llm.shingles import screen_candidates, build_shingle_sets
from starloom.llm.tiles import tiled_join
from starloom.operators.components import connected_components, replace_by_root
from starloom.operators.joins import lookup_join
from starloom.scratch import release, temporary_pins

_BITMAP_WORDS = 8


def similar_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return `row_key`, `doc_id`, `n_shingles`, `component_id` and a `kept` flag for every row.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least `percent`. Words are
    ASCII-lowercased, and shingles are compared by 64-bit hash. `component_id` is the smallest id in the document's
    connected component, including its own, and the row with that id is kept.

    A text with fewer than `shingle_words` words is one shingle. A null or blank text has none and matches nothing, not
    even its duplicates. A null id is chosen only if the component has no other id. Exactly one row per component is
    kept, even with duplicate rows or ids. Other columns are ignored. Empty input returns an empty result.
    """
    if shingle_words < 1 or not 0 < percent <= 100:
        raise ValueError("shingle_words must be positive, and percent from 1 to 100")
    with temporary_pins(docs.sparkSession) as retain:
        components = retain(
            materialize(
                _find_components(keyed_texts(docs), shingle_words, percent),
                "components",
            )
        )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", "row_key", "row")
    leaders = components.groupBy("node").agg(F.min(sort_key).alias("leader"))
    return lookup_join(components, leaders, "node", "node", ["leader"]).select(
        "row_key",
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("leader.doc_id").alias("component_id"),
        (F.col("row") == F.col("leader.row")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the rows retained by `similar_groups`, with all columns unchanged."""
    return apply_decisions(
        docs, similar_groups(docs, shingle_words, percent), F.col("kept")
    )


def _find_components(texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Label each `row` with the root `node` of its connected component."""
    screened = screen_candidates(texts, shingle_words, percent)
    sets, nodes = _deduplicate_sets(build_shingle_sets(texts, screened, shingle_words))

    members = materialize(_with_prefixes(sets, percent), "prefixes")
    first_pass = connected_components(
        _verify_pairs(_pairs_with_typical_sets(members, percent), sets, percent)
    )
    members = materialize(
        replace_by_root(members.withColumn("part", F.col("node")), "part", first_pass),
        "prefixes",
    )
    second_pass = connected_components(
        _verify_pairs(_pairs_across_parts(members, percent), sets, percent)
    )
    nodes = materialize(
        replace_by_root(
            replace_by_root(nodes, "node", first_pass), "node", second_pass
        ),
        "roots",
    )

    # Rows excluded by candidate screening become singleton components.
    joined = screened.join(nodes, "row_key", "left")
    return joined.select(
        "row_key",
        "row_key.doc_id",
        "row",
        "size",
        F.coalesce("node", "row").alias("node"),
    )


def _deduplicate_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct shingle sets, each with a `node` id, and a mapping from `row_key` to `node`."""
    all_sets = materialize(sets, "shingle-sets")
    unique_sets = all_sets.groupBy("digest").agg(
        F.min("row").alias("node"), F.first("shingles").alias("shingles")
    )
    unique_sets = materialize(unique_sets, "shingle-sets")
    nodes = lookup_join(
        all_sets.select("row_key", "digest").distinct(),
        unique_sets,
        "digest",
        "digest",
        ["node"],
    )
    nodes = materialize(nodes.drop("digest"), "nodes")
    release(all_sets)
    return unique_sets, nodes


def _with_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Compute `group`, `size`, `prefix` and the `shared` shingles' `bitmap` and hash for each `node` that can match.

    A shingle unique to one set sorts first and counts towards the prefix length, but is omitted as it can't match.
    Near-duplicates that differ only in unique words therefore still fall into the same group.
    """
    shingle = F.col("shingle")
    exploded = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        F.explode("shingles").alias("shingle"),
    )
    frequencies = (
        exploded.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    shared = lookup_join(
        exploded, frequencies, "shingle", "shingle", ["holders"]
    ).filter(F.isnotnull("holders"))

    word_idx = F.pmod(F.shiftright(shingle, 6), F.lit(_BITMAP_WORDS))
    mask = F.expr("shiftleft(1L, int(shingle & 63))")
    bitmap = F.array(
        *[
            F.bit_xor(F.when(word_idx == index, mask).otherwise(0))
            for index in range(_BITMAP_WORDS)
        ]
    )
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    sorted_sets = (
        shared.repartition("node")
        .groupBy("node", "size")
        .agg(
            sorted_shingles.alias("ordered"),
            F.count("*").alias("shared"),
            bitmap.alias("bitmap"),
        )
    )

    prefix_length = (
        F.col("shared") - F.expr(f"({percent} * size + 99) div 100") + 1
    ).cast("int")
    members = sorted_sets.filter(prefix_length > 0).withColumn(
        "prefix", F.slice("ordered", 1, prefix_length)
    )
    hash_columns = {
        "group": F.xxhash64("size", "prefix"),
        "shared_hash": F.xxhash64("ordered"),
    }
    return members.withColumns(hash_columns).drop("ordered")


def _build_postings(members: DataFrame, *group_columns: str) -> DataFrame:
    """Build one posting per grouping key and prefix `shingle`. `left` counts the shingles from that position on."""
    grouped = members.groupBy(*group_columns, "size", "shared", "prefix").agg(
        F.count("*").alias("members"), F.min("node").alias("leader")
    )
    postings = grouped.select(
        "*", F.posexplode("prefix").alias("place", "shingle")
    ).drop("prefix")
    return postings.withColumn("left", F.col("shared") - F.col("place"))


def _meets_threshold(
    overlap: Column, left_size: Column, right_size: Column, percent: int
) -> Column:
    return 100 * overlap >= percent * (left_size + right_size - overlap)


def _passes_positional_filter(left: Column, right: Column, percent: int) -> Column:
    """Check the positional bound: at the first shared shingle, overlap can't exceed either side's remaining count."""
    return _meets_threshold(
        F.least(left["left"], right["left"]), left["size"], right["size"], percent
    )


def _passes_bitmap_filter(left: Column, right: Column, percent: int) -> Column:
    """Check the bitmap bound on overlap: each differing bit implies a shingle found in only one of the two sets."""
    bit_counts = [
        F.bit_count(left["bitmap"][i].bitwiseXOR(right["bitmap"][i]))
        for i in range(_BITMAP_WORDS)
    ]
    max_overlap = F.shiftright(
        left["shared"] + right["shared"] - reduce(add, bit_counts), 1
    )
    return _meets_threshold(max_overlap, left["size"], right["size"], percent)


def _member_summary(label_column: str) -> Column:
    """Build a struct of the member fields used by the filters, plus the `label` used for its edges."""
    return F.struct(
        "node", F.col(label_column).alias("label"), "size", "shared", "bitmap"
    )


def _pairs_with_typical_sets(members: DataFrame, percent: int) -> DataFrame:
    """Generate candidate pairs between each group's members and the representative set of each prefix shingle.

    Among the sets indexed under a shingle, the representative has the most common size and the fewest unique shingles.
    """
    postings = materialize(_build_postings(members, "group"), "postings")
    by_size = postings.groupBy("shingle", "size").agg(
        F.sum("members").alias("members"),
        F.max(F.struct("shared", "leader", "left", "size")).alias("best"),
    )
    representatives = by_size.groupBy("shingle").agg(
        F.max(F.struct("members", "best"))["best"].alias("typical")
    )
    joined = lookup_join(postings, representatives, "shingle", "shingle", ["typical"])
    candidates = joined.filter(
        _passes_positional_filter(F.struct("left", "size"), F.col("typical"), percent)
    )
    group_pairs = candidates.select("group", "typical.leader").distinct()

    summaries = members.select("group", "node", _member_summary("node").alias("other"))
    with_representative = lookup_join(
        group_pairs, summaries, "leader", "node", ["other"]
    )
    pairs = lookup_join(
        summaries.withColumnRenamed("other", "one"),
        with_representative,
        "group",
        "group",
        ["other"],
    )
    left, right = F.col("one"), F.col("other")
    return pairs.filter(
        (left["node"] != right["node"]) & _passes_bitmap_filter(left, right, percent)
    )


def _pairs_across_parts(members: DataFrame, percent: int) -> DataFrame:
    """Generate all candidate pairs whose sets are in different first-pass components (`part`).

    Members of the same group and component are filtered together as a `unit`. Sets of equal size that differ only in
    unique shingles have the same edges, so they are deduplicated within each component.
    """
    members = members.dropDuplicates(["part", "group", "shared_hash"]).withColumn(
        "unit", F.xxhash64("group", "part")
    )
    members = materialize(members, "prefixes")
    unit_pairs = materialize(
        _candidate_unit_pairs(_cross_part_postings(members, percent), percent),
        "group-pairs",
    )

    summaries = members.select("unit", _member_summary("part"))
    expanded = tiled_join(
        unit_pairs, summaries.toDF("unit", "one"), "unit", "other_unit", "one.node"
    )
    pairs = tiled_join(
        expanded,
        summaries.toDF("other_unit", "other"),
        "other_unit",
        "one.node",
        "other.node",
    )
    return pairs.filter(_passes_bitmap_filter(F.col("one"), F.col("other"), percent))


def _in_indexing_prefix(percent: int) -> Column:
    """Check whether a posting has enough shingles left to match a set of equal size, and so possibly a larger one."""
    return _meets_threshold(F.col("left"), F.col("size"), F.col("size"), percent)


def _cross_part_postings(members: DataFrame, percent: int) -> DataFrame:
    """Return postings of shingles that could connect components, with the `largest` component and the leader's `bitmap`.

    This prunes templated documents with too many unique words, since none can be the smaller set of a matching pair.
    """
    postings = materialize(_build_postings(members, "unit", "part"), "postings")
    component_stats = postings.groupBy("shingle", "part").agg(
        F.count("*").alias("units"),
        F.bool_or(_in_indexing_prefix(percent)).alias("open"),
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        F.max(F.struct("units", "part"))["part"].alias("largest"),
        ((F.count("*") > 1) & F.bool_or("open")).alias("contested"),
    )
    joined = lookup_join(
        postings, shingle_stats.filter("contested"), "shingle", "shingle", ["largest"]
    )
    # A leader's posting count is bounded by its prefix length, so there are no hot keys.
    candidates = lookup_join(
        joined.filter(F.isnotnull("largest")),
        members,
        "leader",
        "node",
        ["bitmap"],
        hot={},
    )
    return materialize(candidates, "postings")


def _candidate_unit_pairs(postings: DataFrame, percent: int) -> DataFrame:
    """Return cross-component (`unit`, `other_unit`) pairs that share a prefix shingle and pass the filters.

    The sets in `other_unit` are at least as large as those in `unit`. Each shingle has two join keys: one indexes its
    largest component and is probed only by the others; the second indexes the others and is probed by all components.
    """
    posting = F.struct("unit", "part", "members", "left", "size", "shared", "bitmap")
    in_largest = F.col("part") == F.col("largest")
    probe_targets = F.explode(F.array_distinct(F.array(F.lit(False), ~in_largest)))
    join_key = F.xxhash64("shingle", "with_largest").alias("meeting")
    index = postings.filter(_in_indexing_prefix(percent)).withColumn(
        "with_largest", in_largest
    )
    probes = postings.withColumn("with_largest", probe_targets)
    index = index.select(join_key, posting.alias("one"))
    probes = probes.select(join_key, posting.alias("other"))
    joined = tiled_join(index, probes, "meeting", "one.unit", "other.unit")

    left, right = F.col("one"), F.col("other")
    in_order = (left["size"] < right["size"]) | (left["size"] == right["size"]) & (
        left["part"] < right["part"]
    )
    pairs = joined.filter(
        (left["part"] != right["part"])
        & in_order
        & _passes_positional_filter(left, right, percent)
    )
    # The leader's bitmap is only valid for the whole unit if the unit has a single member.
    pairs = pairs.filter(
        (left["members"] + right["members"] > 2)
        | _passes_bitmap_filter(left, right, percent)
    )
    return pairs.select("one.unit", right["unit"].alias("other_unit")).distinct()


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the labels of candidate pairs whose full shingle sets meet the Jaccard threshold."""
    candidates = pairs.select("one.node", "one.label", "other.node", "other.label")
    candidates = materialize(
        candidates.toDF("one", "one_label", "other", "other_label"), "candidates"
    )
    with_left = lookup_join(
        candidates, sets, "one", "node", ["shingles"]
    ).withColumnRenamed("shingles", "own")
    with_both = lookup_join(with_left, sets, "other", "node", ["shingles"])
    sizes = [
        F.size(values).cast("long")
        for values in (F.array_intersect("own", "shingles"), "own", "shingles")
    ]
    return with_both.filter(_meets_threshold(*sizes, percent)).select(
        "one_label", "other_label"
    )
