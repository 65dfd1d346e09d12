"""Build a trie of conversations keyed by their leading turns to measure prefix cache savings.

A conversation can be rebuilt from the head of a base conversation followed by its own later turns.
Rebuilt texts are never materialized: the prefixes of each head and each suffix are fingerprinted
once, and a rebuilt prefix's fingerprint is the product of two such fingerprints. Prefixes with the
same depth and fingerprint form a node. Each prefix references its last stored turn, which is used
to check nodes for hash collisions, so the trie is exact. Text is shuffled only to break ties and to
compare those turns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from seepwatch.functions.sql import exprs
from seepwatch.llm.frames import column, utf8_bytes
from seepwatch.llm.sequence_hash import SequenceHash
from seepwatch.operators.joins import prefilter, skew_join, split_by_keys
from seepwatch.operators.ordering import Timeline, with_row_index
from seepwatch.storage import materialize, release, materialize_with_cleanup

# Fingerprints are recomputed with a new seed after a hash collision.
MAX_ATTEMPTS = 4

_NODE_KEY = ["depth", "fingerprint"]
_REFERENCE = "struct(conv_id, turn, xxhash64(role, text) AS checksum) AS reference"


@dataclass(frozen=True)
class PrefixTrie:
    """A trie whose `nodes` are keyed by `depth` and `conv_id`, the smallest member id.

    Each node has `parent_conv_id`, a member count (`n_convs`), a child count (`n_children`) and
    `last_turn`, the `conv_id` and `turn` of a stored copy of its final turn. Over its subtree,
    including itself, `n_leaves` counts leaf nodes and `saved_tokens` counts the code points saved by
    processing shared turns only once. `ends` maps each `member` to the node for its full conversation.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, base: Column | None = None, head: Column | None = None
) -> PrefixTrie:
    """Build a prefix trie from rows with `conv_id`, `turn`, `role` and `text`.

    `base` and `head` are expressions over `conv_id`. A conversation's first `head` turns are replaced
    by those of conversation `base`. A shorter base contributes all its turns, and a missing or null
    base contributes none. Conversations are unchanged by default and where `head` is null or
    negative. The root has depth 0 and contains every conversation, even one left with no turns.

    Turns are ordered by `turn`, nulls first, with ties broken by role and text. A null role or text
    is treated as empty, and texts are never truncated. Duplicate rows count as separate turns. Rows
    with a null `conv_id` are dropped, and empty input produces no nodes. Other columns are ignored.
    """
    stored_turns = turns.where(column("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        *(utf8_bytes(name).cast("string").alias(name) for name in ("role", "text")),
    )
    plans = materialize(
        stored_turns.groupBy("conv_id")
        .count()
        .withColumn("base", col("conv_id") if base is None else base)
        .withColumn("base", col("base").cast(stored_turns.schema["conv_id"].dataType))
        .withColumn("head", greatest(lit(0), lit(head).cast("bigint")))
    )
    max_turns = plans.selectExpr("coalesce(max(count), 0)").first()[0]
    for seed in range(MAX_ATTEMPTS):
        hasher = SequenceHash(seed, max_turns)
        prefixes = materialize_with_cleanup(
            turns.sparkSession, lambda: _rebuilt_prefixes(stored_turns, plans, hasher)
        )
        groups = materialize(_group_prefixes(prefixes))
        if _is_collision_free(groups, prefixes, stored_turns):
            ends = prefixes.where("is_whole").selectExpr(
                *_NODE_KEY, "conv_id AS member"
            )
            ends = skew_join(ends, groups, _NODE_KEY).select(
                "conv_id", "depth", "member"
            )
            return PrefixTrie(_with_node_stats(groups, prefixes), ends)
        release(prefixes, groups)
    raise RuntimeError(
        f"different prefixes shared a fingerprint in {MAX_ATTEMPTS} attempts"
    )


def _order_turns(stored_turns: DataFrame, hasher: SequenceHash) -> DataFrame:
    """Return each turn's `position` in its conversation, `reference`, `code_points` and `item` hash."""
    turn_key = ["conv_id", "turn"]
    turn_hash = hasher.single("role", "text")
    columns = [
        *turn_key,
        _REFERENCE,
        "length(text) AS code_points",
        f"{turn_hash} AS item",
    ]
    duplicate_keys = materialize(
        stored_turns.groupBy(*turn_key).count().where("count > 1")
    )
    if duplicate_keys.isEmpty():
        projected = stored_turns.selectExpr(*columns, "0 AS tie")
    else:
        tied_turns, other_turns = split_by_keys(stored_turns, duplicate_keys, turn_key)
        projected = tied_turns.selectExpr(*columns, "struct(role, text) AS tie").union(
            other_turns.selectExpr(*columns, "NULL")
        )
    indexed = with_row_index(materialize(projected), [*turn_key, "tie"], "place").drop(
        "tie"
    )
    conv_starts = indexed.groupBy("conv_id").agg(F.min("place").alias("first_place"))
    return skew_join(indexed, conv_starts, "conv_id").selectExpr(
        "*", "place - first_place AS position"
    )


def _part_prefixes(
    stored_turns: DataFrame, plans: DataFrame, hasher: SequenceHash
) -> DataFrame:
    """Return one row per prefix of each conversation's head and suffix.

    Each row has the prefix's `length` and its hash without (`before`) and with (`through`) its last turn.
    """
    part_bounds = (
        plans.selectExpr(
            "stack(2, conv_id, head, NULL, base, NULL, head) AS (conv_id, cut, lent)"
        )
        .groupBy("conv_id")
        .agg(*exprs("max(cut) AS cut", "max(lent) AS lent"))
    )
    parts_expr = """stack(2,
        true, if(position < lent, position, -1),
        false, position - cut) AS (in_head, offset)"""
    terms = materialize(
        skew_join(_order_turns(stored_turns, hasher), part_bounds, "conv_id")
        .selectExpr("conv_id", "reference", "code_points", "item", parts_expr)
        .where("offset >= 0")
        .withColumn("item", expr(hasher.shifted("item", "offset")))
    )
    sums = {lane: f"item.{lane}" for lane in hasher.lanes}
    return (
        Timeline(["conv_id", "in_head"], ["offset"])
        .running_sums(terms, sums)
        .selectExpr(
            "conv_id",
            "in_head",
            "offset + 1 AS length",
            "reference",
            "code_points",
            f"{hasher.summed(lambda lane: f'({lane} - item.{lane})')} AS before",
            f"{hasher.summed(lambda lane: lane)} AS through",
        )
    )


def _rebuilt_prefixes(
    stored_turns: DataFrame, plans: DataFrame, hasher: SequenceHash
) -> DataFrame:
    """Return every prefix of each rebuilt conversation with its `fingerprint` and `parent` fingerprint."""
    parts = materialize(_part_prefixes(stored_turns, plans, hasher))
    heads = parts.where("in_head").withColumnRenamed("conv_id", "base")
    base_counts = plans.selectExpr("conv_id AS base", "count AS base_count")
    lengths = skew_join(plans, base_counts, "base", "left").selectExpr(
        "conv_id",
        "base",
        "least(head, coalesce(base_count, 0)) AS borrowed",
        "borrowed + greatest(count - head, 0) AS total",
    )
    roots = lengths.selectExpr(
        "conv_id", "total", "0L AS depth", f"{hasher.empty()} AS fingerprint"
    )
    common_columns = ["conv_id", "total", "reference", "code_points"]
    base_prefixes = (
        skew_join(lengths, heads, "base")
        .where("length <= borrowed")
        .selectExpr(
            *common_columns,
            "length AS depth",
            "through AS fingerprint",
            "before AS parent",
        )
    )
    head_hashes = heads.selectExpr("base", "length AS borrowed", "through AS lead")
    with_head_hash = skew_join(lengths, head_hashes, ["base", "borrowed"], "left")
    with_head_hash = with_head_hash.withColumn(
        "lead", expr(f"coalesce(lead, {hasher.empty()})")
    )
    extended_prefixes = skew_join(
        parts.where("NOT in_head"), with_head_hash, "conv_id"
    ).selectExpr(
        *common_columns,
        "borrowed + length",
        hasher.joined("lead", "borrowed", "through"),
        hasher.joined("lead", "borrowed", "before"),
    )
    return (
        base_prefixes.union(extended_prefixes)
        .unionByName(roots, allowMissingColumns=True)
        .selectExpr("* EXCEPT (total)", "depth = total AS is_whole")
    )


def _group_prefixes(prefixes: DataFrame) -> DataFrame:
    return prefixes.groupBy(*_NODE_KEY).agg(
        *exprs(
            "min(conv_id) AS conv_id",
            "count(*) AS n_convs",
            "min(parent) AS parent",
            "min(reference) AS last_turn",
            "min(parent) <> max(parent) AS parents_differ",
            "min(reference) <> max(reference) AS references_differ",
            "bigint(bool_and(is_whole)) AS leaf",
            "(count(*) - 1) * coalesce(max(code_points), 0) AS saved",
        )
    )


def _is_collision_free(
    groups: DataFrame, prefixes: DataFrame, stored_turns: DataFrame
) -> bool:
    """Return whether each group has one parent and one last turn, and so by induction one sequence.

    Turn contents are read and compared only for groups that reference different stored turns.
    """
    if not groups.where("parents_differ").isEmpty():
        return False
    candidates = skew_join(
        prefixes, groups.where("references_differ").select(*_NODE_KEY), _NODE_KEY
    )
    candidates = materialize(candidates.select(*_NODE_KEY, "reference").distinct())
    contents = stored_turns.selectExpr(_REFERENCE, "struct(role, text) AS content")
    comparisons = (
        skew_join(
            candidates,
            prefilter(contents, candidates, ["reference"]).hint("merge"),
            "reference",
        )
        .groupBy(*_NODE_KEY)
        .agg(expr("min(content) <> max(content) AS differ"))
    )
    all_match = comparisons.where("differ").isEmpty()
    release(candidates)
    return all_match


def _with_node_stats(groups: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add each node's parent, child count and subtree totals in a fixed number of steps at any depth.

    Each node is attributed to its smallest member. A subtree's total is then the sum over its
    members, minus what is attributed to its smallest member at ancestor nodes.
    """
    conv_totals = groups.groupBy("conv_id").agg(
        *exprs("sum(leaf) AS leaves", "sum(saved) AS earned")
    )
    members = skew_join(prefixes, conv_totals, "conv_id").select(
        *_NODE_KEY, "leaves", "earned"
    )
    children = groups.where("depth > 0").selectExpr(
        "depth - 1", "parent", "NULL", "NULL"
    )
    subtree_stats = (
        members.union(children)
        .groupBy(*_NODE_KEY)
        .agg(
            *exprs(
                "count_if(leaves IS NULL) AS n_children",
                "sum(leaves) AS n_leaves",
                "sum(earned) AS earned",
            )
        )
    )
    parents = groups.selectExpr(
        "depth + 1 AS depth", "fingerprint AS parent", "conv_id AS parent_conv_id"
    )
    return (
        Timeline(["conv_id"], ["depth"])
        .running_sum(groups, "saved", "earned_so_far")
        .join(subtree_stats, _NODE_KEY)
        .transform(skew_join, parents, ["depth", "parent"], "left")
        .selectExpr(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "earned - earned_so_far + saved AS saved_tokens",
            "if(depth > 0, struct(last_turn.conv_id, last_turn.turn), NULL) AS last_turn",
        )
    )
