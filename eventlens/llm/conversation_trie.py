"""The tree of shared conversation openings, with totals over every subtree.

Conversations that begin with the same turns share a path from the root.  A
node is named by 128 bits that its turns determine, so conversations find their
common nodes by grouping, wherever they are read.

Totals rise in bands of a fixed number of levels.  A node hands its values to
its ancestors within its band and to the node at the band's upper edge.  The
nodes at the edges form a smaller tree of the same kind, which is totalled in
the same way; then each edge node hands what lies below it to its ancestors in
the band above.  A node is thus copied at most once per level of a band, and the
passes grow with the logarithm of the longest conversation.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import floor_div
from eventlens.llm.tables import written
from eventlens.operators.sequence import fixed_chunks, rank_within_key

#: Longer conversations are read in stretches of so many turns, each by a task of its own; a multiple of any band.
STRETCH = 1 << 16
#: Ids are joined to text in ranges of so many.
ID_RANGE = 1 << 12
#: Orders turns without a number before all others.
_FIRST = -(1 << 62)


def conversation_paths(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per turn: ``conv_id, depth, node, parent, text_bytes``, the node being all turns up to this one.

    Turns are ordered by number, those without one first, and equal numbers by
    content.  Null roles and texts count as empty; rows without a conversation
    are left out.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col)]
    rows = turns.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("conv_id"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(_FIRST)).alias("turn"),
        F.xxhash64(*said).alias("a"),
        F.xxhash64(F.lit("again"), *said).alias("b"),
        F.octet_length(said[1]).cast("long").alias("text_bytes"),
    )
    rows = rank_within_key(rows, ["conv_id"], ["turn", "a", "b"], fixed_chunks(STRETCH), "depth")
    rows = rows.select("conv_id", "depth", floor_div(F.col("depth") - 1, STRETCH).alias("stretch"), F.xxhash64("depth", "a").alias("a"), F.xxhash64("depth", "b").alias("b"), "text_bytes")

    # What the earlier stretches of a long conversation add up to; most conversations have only one.
    before = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("conv_id", "stretch").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    carried = whole.select("conv_id", "stretch", F.bit_xor("a").over(before).alias("a0"), F.bit_xor("b").over(before).alias("b0")).where("stretch > 0")
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.join(carried, ["conv_id", "stretch"], "left")
    up_to = [F.coalesce(f"{c}0", F.lit(0)).bitwiseXOR(F.bit_xor(c).over(so_far)) for c in "ab"]
    return rows.select("conv_id", "depth", "a", "b", up_to[0].alias("to_a"), up_to[1].alias("to_b"), "text_bytes").select(
        "conv_id",
        "depth",
        F.struct(F.col("to_a").alias("a"), F.col("to_b").alias("b")).alias("node"),
        F.struct(F.col("to_a").bitwiseXOR(F.col("a")).alias("a"), F.col("to_b").bitwiseXOR(F.col("b")).alias("b")).alias("parent"),
        "text_bytes",
    )


def below(paths: DataFrame, values: DataFrame, deepest: int, band: int) -> DataFrame:
    """Sums of ``values`` over everything below each node.

    ``paths`` has ``conv_id, depth, node, parent`` and ``values`` a ``node`` with
    its numbers; returns the same columns as ``values``.
    """
    names = [c for c in values.columns if c != "node"]
    in_band = Window.partitionBy("conv_id", floor_div(F.col("depth") - 1, STRETCH), floor_div(F.col("depth") - 1, band)).orderBy("depth")
    reach = paths.withColumn("above", F.collect_list("parent").over(in_band))

    def handed_up(rows: DataFrame) -> DataFrame:
        return rows.select(F.explode("above").alias("node"), *names).groupBy("node").agg(*(F.sum(c).alias(c) for c in names))

    nodes = reach.groupBy("node").agg(F.first("above").alias("above"))
    near = handed_up(nodes.join(values, "node"))
    if deepest <= band:
        return near
    near = written(near, "band_sums")
    edges = reach.where(F.col("depth") % band == 0).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), "node", F.get("above", F.lit(0)).alias("parent"), "above")
    edges = written(edges, "band_edges")
    far = below(edges.drop("above"), near, deepest // band, band)
    complete = near.unionByName(far).groupBy("node").agg(*(F.sum(c).alias(c) for c in names))
    lower = handed_up(edges.groupBy("node").agg(F.first("above").alias("above")).join(complete, "node"))
    return near.unionByName(lower).groupBy("node").agg(*(F.sum(c).alias(c) for c in names))


def id_list_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each node: ``node, ends_sha256`` from ``node, conv_id``.

    Ids are joined in ranges first; then one pass over the sorted ranges feeds
    them to the digest, holding no more than a range.
    """
    ranges = ends.groupBy("node", F.shiftright("conv_id", ID_RANGE.bit_length() - 1).alias("range")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digest(batches):
        node, state = None, None
        for batch in batches:
            found = []
            for a, b, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (a, b) == node:
                    state.update(b",")
                else:
                    if node:
                        found.append((*node, state.hexdigest()))
                    node, state = (a, b), hashlib.sha256()
                state.update(ids.encode())
            yield from rows(found)
        if node:
            yield from rows([(*node, state.hexdigest())])

    def rows(found):
        if found:
            yield pa.record_batch([pa.array(c) for c in zip(*found)], names=["a", "b", "ends_sha256"])

    ordered = ranges.repartition("node").sortWithinPartitions("node", "range").select("node.a", "node.b", "ids")
    return ordered.mapInArrow(digest, "a long, b long, ends_sha256 string").select(F.struct("a", "b").alias("node"), "ends_sha256")


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", band: int = 16
) -> DataFrame:
    """One row per distinct opening of the conversations, from the root without turns down.

    Returns ``conv_id`` (the smallest that begins so), ``depth`` (turns),
    ``parent_conv_id`` (null at the root), ``n_convs``, ``n_children``,
    ``n_leaves`` (openings below, or itself, that no conversation continues),
    ``saved_tokens`` (text bytes that conversations share with the first of
    their node, summed over the subtree) and ``ends_sha256`` (of the ids that
    end here, ascending and joined by commas).  ``conversations`` may name ids
    without any turn in its first column; they end at the root.  Without any
    conversation there is no row.  Repeated rows of ``turns`` are turns of
    their own; see :func:`conversation_paths` for nulls and ties.  ``band`` is a
    power of two up to ``STRETCH``.
    """
    paths = written(conversation_paths(turns, id_col, turn_col, role_col, text_col), "conversation_paths")
    lengths = paths.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"), F.max("depth").alias("depth"))
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    if conversations is not None:
        named = conversations.select(F.col(conversations.columns[0]).cast("long").alias("conv_id")).where("conv_id IS NOT NULL")
        lengths = lengths.unionByName(named.distinct().join(lengths, "conv_id", "left_anti").select("conv_id", root.alias("node"), F.lit(0).cast("long").alias("depth")))
    ends = written(lengths, "conversation_ends")
    first, n_convs, deepest = ends.agg(F.min("conv_id"), F.count("*"), F.max("depth")).first()

    members = paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.min("parent").alias("parent"), F.count("*").alias("n_convs"), F.min("text_bytes").alias("text_bytes")
    )
    children = members.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = members.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = nodes.withColumn("leaves", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("text_bytes"))
    nodes = written(nodes, "conversation_nodes")

    # Openings of one turn have the root as their parent, whose smallest id is known; only deeper ones look theirs up.
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.where("depth = 1").withColumn("parent_conv_id", F.lit(first).cast("long"))
    placed = placed.unionByName(nodes.where("depth > 1").join(parents, "parent"))
    top = paths.sparkSession.range(1 if n_convs else 0).select(
        root.alias("node"), F.lit(first).cast("long").alias("conv_id"), F.lit(0).cast("long").alias("depth"), F.lit(None).cast(nodes.schema["parent"].dataType).alias("parent"),
        F.lit(n_convs).cast("long").alias("n_convs"), F.lit(0).cast("long").alias("text_bytes"), F.lit(nodes.where("depth = 1").count()).cast("long").alias("n_children"),
        F.lit(0 if deepest else 1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"), F.lit(None).cast("long").alias("parent_conv_id"),
    )
    totals = below(paths, nodes.select("node", "leaves", "saved"), deepest or 0, band)
    return (
        placed.unionByName(top)
        .join(totals.toDF("node", "leaves_below", "saved_below"), "node", "left")
        .join(id_list_digests(ends.select("node", "conv_id")), "node", "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
            (F.col("leaves") + F.coalesce("leaves_below", F.lit(0))).alias("n_leaves"),
            (F.col("saved") + F.coalesce("saved_below", F.lit(0))).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"),
        )
    )
