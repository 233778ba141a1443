"""Exact Jaccard similarity self-join on word shingles, using set relations to prune work.

Adapted from Wang et al., "Leveraging Set Relations in Exact Set Similarity Join" (2017):

- Index-level skipping. Shingles are sorted by ascending frequency, and each set is indexed by its
  prefix. Posting lists are split into blocks by set size and position. A probe skips any block
  whose position leaves too few shingles for a match, without reading its entries.
- Answer-level skipping. A set that is highly similar to another joins that leader's family and is
  stored as a diff against the leader. Only leaders are compared in full; results for members are
  derived from their leader's result and their diffs.

Grouping needs no edges between sets that are already connected, so clusters (the ``clan`` column)
are merged first wherever a few comparisons suffice. Hot shingles and large groups of exact
duplicates are counted before any shuffle and looked up through a bounded broadcast. To limit skew,
large families are split into parts, and joins on a leader or part are salted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthwise.llm.clans import find_cross_cluster_postings, merge_clusters
from monthwise.llm.rows import join_attributes_deduplicated, skew_join
from monthwise.llm.shingles import screen_candidates, compute_shingle_sets
from monthwise.operators.components import connected_components
from monthwise.operators.joins import salted_join
from monthwise.runtime.folders import Workspace, materialize
from monthwise.runtime.sizing import broadcast_if_small

# Candidate leaders to check before a set becomes its own leader. Affects performance, not results.
_MAX_LEADER_CANDIDATES = 3

# Approximate number of family members per join key.
_PART_SIZE = 100


def _meets_jaccard_threshold(
    overlap: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    return 100 * overlap >= percent * (size_a + size_b - overlap)


def _prefix_columns(df: DataFrame, prefix: str) -> DataFrame:
    return df.toDF(*[f"{prefix}{name}" for name in df.columns])


def _deduplicate_sets(screened: DataFrame) -> DataFrame:
    """Return each distinct set that has duplicates or a possible match, with its first document."""
    isolated = F.bool_or("isolated").alias("isolated")
    per_key = (
        screened.filter("promising")
        .groupBy("fingerprint", "row_key")
        .agg(
            F.min("row_no").alias("row_no"),
            (F.count("*") > 1).alias("repeated"),
            isolated,
        )
    )
    has_null_id = F.col("row_key.doc_id").isNull().alias("nameless")
    return per_key.groupBy("fingerprint").agg(
        F.min("row_no").alias("set_id"),
        F.min(F.struct(has_null_id, "row_key", "repeated")).alias("first"),
        F.count("*").alias("copies"),
        isolated,
    )


def _sort_shingles_by_frequency(
    sets: DataFrame, percent: int, work: Workspace
) -> DataFrame:
    """Return each set's ``size``, ``rarity`` and shared ``shingles`` in ascending frequency order.

    Shingles unique to one set would sort first; they are omitted and only count towards the size.
    """
    sets = work.store(sets)
    entries = sets.select(
        "set_id", F.size("shingles").cast("long").alias("size"), "shingles"
    )
    entries = entries.select("set_id", "size", F.explode("shingles").alias("shingle"))
    shared_shingles = work.store(
        entries.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    size, n_shared = F.col("size"), F.count("*")
    sorted_shingles = F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
        "shingle"
    ]
    sorted_sets = work.store(
        skew_join(entries, shared_shingles, ["shingle"], "holders", spread_by="set_id")
        .repartition("set_id")
        .groupBy("set_id", "size")
        .agg(
            sorted_shingles.alias("shingles"),
            ((size - n_shared + F.sum(1 / F.col("holders"))) / size).alias("rarity"),
            n_shared.alias("n_shared"),
        )
        .filter(100 * F.col("n_shared") >= percent * size)
        .drop("n_shared")
    )
    work.release(sets, shared_shingles)
    return sorted_sets


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index each set under every shingle that could be the first it shares with a matching set.

    ``reach`` encodes the position as the largest set size the remaining shingles can still match.
    ``previous`` is the preceding shingle in the set, or the current one at the first position.
    """
    size, n_shared = F.col("size"), F.col("n_shared")
    min_overlap = F.floor((percent * size + 99) / 100)
    prefix = F.slice("shingles", 1, (n_shared - min_overlap + 1).cast("int"))
    remaining = (n_shared - F.col("position")).cast("long")
    return (
        sets.withColumn("n_shared", F.size("shingles"))
        .select("*", F.posexplode(prefix).alias("position", "shingle"))
        .withColumn("reach", F.floor((100 + percent) * remaining / percent) - size)
        .withColumn(
            "previous", F.get("shingles", F.greatest(F.col("position") - 1, F.lit(0)))
        )
        .drop("shingles", "n_shared", "position")
    )


def _leader_trials(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Return candidate leaders (``leader_set_id``) for each ``set_id``.

    The candidates are the sets that rank first by lowest rarity in most of its posting lists.
    """
    postings = _build_prefix_index(sets, percent)
    list_heads = work.store(
        postings.groupBy("shingle")
        .agg(
            F.min(F.struct("rarity", "set_id")).alias("head"),
            F.count("*").alias("listed"),
        )
        .filter(F.col("listed") > 1)
    )
    rank_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "head")
    candidates = work.store(
        skew_join(
            postings.select("shingle", "set_id"),
            list_heads,
            ["shingle"],
            "listed",
            "set_id",
        )
        .filter(F.col("head.set_id") != F.col("set_id"))
        .groupBy("set_id", "head")
        .count()
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= _MAX_LEADER_CANDIDATES)
        .select("set_id", F.col("head.set_id").alias("leader_set_id"))
    )
    work.release(list_heads)
    return candidates


def _group_by_leader(sets: DataFrame, percent: int, work: Workspace) -> DataFrame:
    """Assign each set a ``leader``, a diff against it (``gained``, ``lost``) and a ``clan``.

    A set's leader is its lowest-rarity candidate that meets the similarity threshold, or the set
    itself if none does. The cluster id (``clan``) is the leader's own leader, so all sets in a
    cluster are connected by matches.
    """
    candidates = _leader_trials(sets, percent, work)
    assignment = F.struct(
        "leader_rarity", F.col("leader_set_id").alias("leader"), "gained", "lost"
    )
    overlap = (F.size("shingles") - F.size("gained")).cast("long")
    followers = work.store(
        salted_join(candidates, _prefix_columns(sets, "leader_"), ["leader_set_id"])
        .join(sets, "set_id")
        .withColumn("gained", F.array_except("shingles", "leader_shingles"))
        .filter(
            _meets_jaccard_threshold(
                overlap, F.col("size"), F.col("leader_size"), percent
            )
        )
        .withColumn("lost", F.array_except("leader_shingles", "shingles"))
        .groupBy("set_id")
        .agg(F.min(assignment).alias("followed"))
        .select("set_id", "followed.leader", "followed.gained", "followed.lost")
    )
    empty_array = F.array().cast("array<bigint>")
    parents = followers.select(
        F.col("set_id").alias("leader"), F.col("leader").alias("clan")
    )
    members = work.store(
        sets.join(
            salted_join(followers, parents, ["leader"], "left"), "set_id", "left"
        ).select(
            "set_id",
            "size",
            F.coalesce("leader", "set_id").alias("leader"),
            F.coalesce("gained", empty_array).alias("gained"),
            F.coalesce("lost", empty_array).alias("lost"),
            F.coalesce("clan", "leader", "set_id").alias("clan"),
        )
    )
    work.release(candidates, followers)
    return members


def _build_member_postings(
    sets: DataFrame, members: DataFrame, percent: int
) -> DataFrame:
    member_sets = sets.drop("rarity").join(
        members.select("set_id", "leader", "clan"), "set_id"
    )
    return _build_prefix_index(member_sets, percent)


def _verify_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the (``set_id``, ``other_set_id``) pairs whose full sets meet the threshold."""
    overlap = F.size(F.array_intersect("shingles", "other_shingles")).cast("long")
    return (
        pairs.join(sets, "set_id")
        .join(_prefix_columns(sets, "other_"), "other_set_id")
        .filter(
            _meets_jaccard_threshold(
                overlap, F.col("size"), F.col("other_size"), percent
            )
        )
    )


def _candidate_families(postings: DataFrame, work: Workspace) -> DataFrame:
    """Return cross-cluster (``leader``, ``other_leader``) pairs whose members may match.

    A family has one entry per cross-cluster posting list, with its members' minimum size and
    maximum reach. Every candidate pair has a side outside the list's largest cluster, so only those
    entries probe the index. A probe skips blocks that fail the size bounds, and blocks with the
    same previous shingle, since those pairs are already covered by that shingle's posting list.
    """
    common_previous = F.when(F.min("previous") == F.max("previous"), F.min("previous"))
    entries = work.store(
        postings.groupBy("shingle", "largest_clan", "clan", "leader").agg(
            F.min("size").alias("size"),
            F.max("reach").alias("reach"),
            F.coalesce(common_previous, "shingle").alias("previous"),
        )
    )
    block_keys = ["shingle", "other_size", "other_reach", "other_previous"]
    index = _prefix_columns(entries, "other_").withColumnRenamed(
        "other_shingle", "shingle"
    )
    in_bounds = (F.col("size") <= F.col("other_reach")) & (
        F.col("other_size") <= F.col("reach")
    )
    seen = (F.col("previous") == F.col("other_previous")) & (
        F.col("previous") != F.col("shingle")
    )
    probes = entries.filter(F.col("clan") != F.col("largest_clan"))
    leader_cols = ("leader", "other_leader")
    return (
        salted_join(probes, index.select(*block_keys).distinct(), ["shingle"])
        .filter(in_bounds & ~seen)
        .join(index, block_keys)
        .filter(F.col("clan") != F.col("other_clan"))
        .select(
            F.least(*leader_cols).alias("leader"),
            F.greatest(*leader_cols).alias("other_leader"),
        )
        .distinct()
    )


def _compute_leader_diffs(
    family_pairs: DataFrame,
    sets: DataFrame,
    family_stats: DataFrame,
    percent: int,
    work: Workspace,
) -> DataFrame:
    """Compute the diff of the first leader against the second for each pair of families.

    A pair is pruned if the upper bound on its members' overlap cannot meet the threshold.
    """
    leaders = sets.select(F.col("set_id").alias("leader"), "shingles").join(
        family_stats, "leader"
    )
    family_pairs = work.store(family_pairs)
    leaders = work.store(leaders)
    leader_pairs = salted_join(
        salted_join(family_pairs, leaders, ["leader"]),
        _prefix_columns(leaders, "other_"),
        ["other_leader"],
    )
    base_size = F.size("other_shingles").cast("long")
    lost = F.array_except("other_shingles", "shingles")
    max_overlap = (
        base_size - F.size(lost) + F.col("most_gained") + F.col("other_most_gained")
    )
    may_match = _meets_jaccard_threshold(
        max_overlap, F.col("least_size"), F.col("other_least_size"), percent
    )
    leader_diffs = work.store(
        leader_pairs.filter(may_match).select(
            "leader",
            "parts",
            *[
                f"other_{name}"
                for name in ("leader", "parts", "least_size", "most_gained")
            ],
            base_size.alias("base_size"),
            F.array_except("shingles", "other_shingles").alias("leader_gained"),
            lost.alias("leader_lost"),
        )
    )
    work.release(family_pairs, leaders)
    return leader_diffs


def _join_members(df: DataFrame, members: DataFrame, prefix: str = "") -> DataFrame:
    """Join each row to all members of the family selected by ``prefix``, on leader and part."""
    part = F.explode(F.sequence(F.lit(0), F.col(f"{prefix}parts") - 1)).alias(
        f"{prefix}part"
    )
    join_keys = [f"{prefix}leader", f"{prefix}part"]
    return salted_join(
        df.select("*", part), _prefix_columns(members, prefix), join_keys
    )


def _member_pairs(
    family_pairs: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    percent: int,
    work: Workspace,
) -> DataFrame:
    """Expand pairs of families into candidate member pairs, each with its ``overlap``.

    Only the two leaders are compared in full. Each member's diff is rebased from its own leader
    onto the other leader, and the overlap follows from two diffs against the same set. A member is
    pruned if the upper bound on its overlap with the other family cannot meet the threshold.
    """
    family_stats = work.store(
        members.groupBy("leader").agg(
            F.min("size").alias("least_size"),
            F.max(F.size("gained")).alias("most_gained"),
            F.ceil(F.count("*") / _PART_SIZE).alias("parts"),
        )
    )
    leader_diffs = _compute_leader_diffs(
        family_pairs, sets, family_stats, percent, work
    )
    with_part_counts = salted_join(
        members, family_stats.select("leader", "parts"), ["leader"]
    )
    part = F.pmod(F.xxhash64("set_id"), F.col("parts"))
    members = work.store(with_part_counts.withColumn("part", part).drop("parts"))

    def rebase_diff(kind: str, opposite: str) -> Column:
        inherited = F.array_except(f"leader_{kind}", opposite)
        return F.concat(inherited, F.array_except(kind, f"leader_{opposite}"))

    base_size = F.col("base_size")
    max_overlap = (
        base_size - F.size("lost") + F.least(F.size("gained"), "other_most_gained")
    )
    candidates = work.store(
        _join_members(leader_diffs, members)
        .withColumns(
            {
                "gained": rebase_diff("gained", "lost"),
                "lost": rebase_diff("lost", "gained"),
            }
        )
        .filter(
            _meets_jaccard_threshold(
                max_overlap, F.col("size"), F.col("other_least_size"), percent
            )
        )
        .drop("leader_gained", "leader_lost", "other_least_size", "other_most_gained")
    )
    work.release(family_stats, leader_diffs)
    overlap = (
        base_size
        - F.size(F.array_union("lost", "other_lost"))
        + F.size(F.array_intersect("gained", "other_gained"))
    )
    return _join_members(candidates, members, "other_").withColumn("overlap", overlap)


def _derive_member_pairs(
    family_pairs: DataFrame,
    sets: DataFrame,
    members: DataFrame,
    percent: int,
    work: Workspace,
) -> DataFrame:
    """Return all matching member pairs of the given family pairs, each with its ``overlap``."""
    return (
        _member_pairs(family_pairs, sets, members, percent, work)
        .filter(
            _meets_jaccard_threshold(
                F.col("overlap"), F.col("size"), F.col("other_size"), percent
            )
        )
        .select(
            "set_id",
            "other_set_id",
            "clan",
            "other_clan",
            "size",
            "other_size",
            "overlap",
        )
    )


def _prepare_join_inputs(
    docs: DataFrame, width: int, percent: int, work: Workspace
) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Return the screened rows, distinct sets, frequency-sorted sets and family memberships."""
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word or more, and the threshold is 1 to 100 percent"
        )
    screened = screen_candidates(docs, width, percent, work)
    distinct_sets = work.store(_deduplicate_sets(screened))
    candidates = distinct_sets.filter(~F.col("isolated")).select(
        "first.row_key", "first.repeated", "set_id"
    )
    sets = _sort_shingles_by_frequency(
        compute_shingle_sets(docs, candidates, width), percent, work
    )
    return screened, distinct_sets, sets, _group_by_leader(sets, percent, work)


def find_similar_pairs(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Return ``doc_id``, ``other_doc_id`` and ``jaccard`` for each matching pair of distinct sets.

    Sets and matches are defined as in ``near_duplicate_groups``. Each set is represented by its
    smallest document id, so exact duplicates are not listed. The output is still quadratic in the
    size of a near-duplicate group; use ``near_duplicate_groups`` where that matters.
    """
    with Workspace() as work:
        _, distinct_sets, sets, members = _prepare_join_inputs(
            docs, width, percent, work
        )
        members = members.withColumn("clan", F.col("leader"))
        self_pairs = members.select(
            "leader", F.col("leader").alias("other_leader")
        ).distinct()
        postings = find_cross_cluster_postings(
            _build_member_postings(sets, members, percent), work
        ).postings
        family_pairs = _candidate_families(postings, work).union(self_pairs)
        doc_ids = distinct_sets.select("set_id", "first.row_key.doc_id")
        union_size = F.col("size") + F.col("other_size") - F.col("overlap")
        return materialize(
            _derive_member_pairs(family_pairs, sets, members, percent, work)
            .filter("clan != other_clan OR set_id < other_set_id")
            .join(doc_ids, "set_id")
            .join(_prefix_columns(doc_ids, "other_"), "other_set_id")
            .select(
                "doc_id",
                "other_doc_id",
                (F.col("overlap") / union_size).alias("jaccard"),
            )
        )


def _assign_duplicate_groups(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return each row's ``row_key`` and ``size``, and the key of its group's ``first`` row."""
    with Workspace() as work:
        screened, distinct_sets, sets, members = _prepare_join_inputs(
            docs, width, percent, work
        )
        verify = partial(_verify_pairs, sets=sets, percent=percent)
        postings = _build_member_postings(sets, members, percent)
        members, postings = merge_clusters(members, postings, verify, work)
        family_pairs = _candidate_families(postings, work)
        work.release(postings)
        edges = _derive_member_pairs(family_pairs, sets, members, percent, work)
        components = connected_components(
            edges.select("clan", "other_clan").toDF("a", "b")
        )
        set_groups = work.store(
            distinct_sets.join(members.select("set_id", "clan"), "set_id", "left")
            .withColumn("node", F.coalesce("clan", "set_id"))
            .join(components, "node", "left")
            .withColumn("group", F.coalesce("component", "node"))
            .select("fingerprint", "copies", "first", "group")
        )
        representatives = work.store(
            set_groups.groupBy("group").agg(
                F.min("first")["row_key"].alias("first"), F.count("*").alias("sets")
            )
        )
        by_set = skew_join(
            set_groups.drop("first"), representatives, ["group"], "sets", "fingerprint"
        )
        by_set = work.store(by_set.select("fingerprint", "copies", "first"))
        candidates = screened.filter("promising")
        singletons = screened.filter(~F.col("promising"))
        return materialize(
            skew_join(candidates, by_set, ["fingerprint"], "copies", "row_no")
            .select("row_key", "size", "first")
            .union(
                singletons.select("row_key", "size", F.col("row_key").alias("first"))
            )
        )


def near_duplicate_groups(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

    A text's set contains its distinct shingles of ``width`` words, with ASCII letters lowercased;
    a shorter text is a single shingle. Two texts match when their Jaccard similarity is at least
    ``percent`` percent (inclusive). ``component_id`` is the smallest id in the row's connected
    component, including its own. The result is exact. Only comparisons between sets that are
    already connected are skipped, so the cost of a large duplicate group is linear in its size.
    Many texts that all fall just below the threshold must still be compared pairwise.

    Texts are not truncated. A null or wordless text has an empty set and matches nothing. Rows that
    share an id are separate documents. ``component_id`` is null only if every id in the group is.
    Other columns are ignored, and empty input gives empty output. Shingles are compared as 64-bit
    hashes.
    """
    return _assign_duplicate_groups(docs, width, percent).select(
        "row_key.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def _find_duplicates_by_original(
    docs: DataFrame, originals: DataFrame, width: int, percent: int
) -> DataFrame:
    """Return the ids of documents whose originals are all near duplicates of a lower id's original."""
    doc_ids = broadcast_if_small(materialize(docs.select("doc_id")))
    matched_originals = originals.select("doc_id", "text").join(
        doc_ids, "doc_id", "left_semi"
    )
    is_duplicate = F.bool_and(F.col("component_id") < F.col("doc_id")).alias("is_later")
    by_id = (
        near_duplicate_groups(matched_originals, width, percent)
        .groupBy("doc_id")
        .agg(is_duplicate)
    )
    return by_id.filter("is_later").select("doc_id")


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group in ``near_duplicate_groups``.

    Ties are broken by a row hash, and rows with the same id and text are deduplicated.

    Removing shared lines strips the very content that identifies a duplicate. If the texts were
    edited that way, pass the unedited table as ``originals``: a row is then kept only if it also
    came first in its group before editing.
    """
    retained_keys = (
        _assign_duplicate_groups(docs, width, percent)
        .filter(F.col("row_key") == F.col("first"))
        .groupBy("row_key")
        .agg((F.count("*") > 1).alias("repeated"))
    )
    if originals is not None:
        duplicate_ids = _find_duplicates_by_original(docs, originals, width, percent)
        retained_keys = retained_keys.join(
            duplicate_ids, F.col("row_key.doc_id") == F.col("doc_id"), "left_anti"
        )
    return join_attributes_deduplicated(docs, materialize(retained_keys))
