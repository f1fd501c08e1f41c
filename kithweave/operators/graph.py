"""Friendship-graph operators over adjacency rows ``(user_id, friends)``.

A member's friend set F(m) is the union of the comma-separated tokens of all of its
adjacency rows, taken literally, without empty tokens, repeats or m itself. Almost
every operator works on the distinct arc table (user_id -> friend_id) rather than on
per-member arrays: arcs shuffle evenly, while an array per member puts a hub's whole
list in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithweave.functions.columns import by_length_then_text, pair_high, pair_low, split_tokens
from kithweave.operators.pairs import DEFAULT_BLOCK, pair_totals, pairs_within_groups
from kithweave.operators.relational import broadcast_if_small
from kithweave.session import StateTables


def both_ways(df: DataFrame, a: str, b: str, out_a: str, out_b: str,
              keep: list[str] | None = None) -> DataFrame:
    """Every row twice, once as (a, b) and once as (b, a), in a single pass.

    An explode of a two-element array instead of a union of two projections: the input
    is computed once even when the optimizer would push different filters into the
    two branches of a union.
    """
    extra = [F.col(c) for c in (keep or [])]
    pair = F.array(F.struct(F.col(a).alias(out_a), F.col(b).alias(out_b), *extra),
                   F.struct(F.col(b).alias(out_a), F.col(a).alias(out_b), *extra))
    return df.select(F.explode(pair).alias("_r")).select("_r.*")


def listed_friends(adj: DataFrame) -> DataFrame:
    """Every listed friendship (user_id, friend_id), as often as it is listed."""
    return (adj.select("user_id", F.explode(split_tokens("friends")).alias("friend_id"))
            .where((F.col("friend_id") != "") & (F.col("friend_id") != F.col("user_id"))))


def friend_arcs(adj: DataFrame) -> DataFrame:
    """Distinct listed friendships (user_id, friend_id), one per member and friend."""
    return listed_friends(adj).distinct()


def friendship_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listed friendships that only one of two snapshots has: 'added' or 'removed'."""
    both = (friend_arcs(before).withColumn("change", F.lit("removed"))
            .unionByName(friend_arcs(after).withColumn("change", F.lit("added"))))
    return (both.groupBy("user_id", "friend_id")
            .agg(F.count(F.lit(1)).alias("_n"), F.min("change").alias("change"))
            .where("_n = 1").drop("_n"))


def members(adj: DataFrame) -> DataFrame:
    """Distinct ids that have at least one adjacency row."""
    return adj.select("user_id").distinct()


def friend_sets(adj: DataFrame) -> DataFrame:
    """One row per member: friends as an array ordered by length then text, and its size.

    Repeated and split lines merge; a member whose lines list nobody gets [] and 0.
    The tokens are filtered before the aggregation, and collect_set drops the nulls
    that stand for empty tokens, so one shuffle builds the sets.
    """
    tok = F.explode_outer(split_tokens("friends")).alias("t")
    rows = adj.select("user_id", tok)
    keep = F.when((F.col("t") != "") & (F.col("t") != F.col("user_id")), F.col("t"))
    sets = rows.groupBy("user_id").agg(F.collect_set(keep).alias("_set"))
    return sets.select(
        "user_id",
        by_length_then_text(F.col("_set")).alias("friends"),
        F.size("_set").cast("long").alias("friend_count"),
    )


def filter_users(adj: DataFrame, ids: list[str]) -> DataFrame:
    """Adjacency rows of the given ids; the filter is pushed into the Parquet scan."""
    return adj.where(F.col("user_id").isin(list(dict.fromkeys(ids))))


def friend_edges(adj: DataFrame) -> DataFrame:
    """One row per listed friendship, with the unordered pair in binary text order."""
    return friend_arcs(adj).select(
        "user_id", "friend_id",
        pair_low("user_id", "friend_id").alias("user_a"),
        pair_high("user_id", "friend_id").alias("user_b"),
    )


def undirected_edges(adj: DataFrame) -> DataFrame:
    """Edges of the symmetric graph (user_a < user_b) and whether both sides list them.

    Repeats of a friendship need no removal first. They are rare, so the rows are dealt out by
    pair before they are aggregated: a table of pairs for every part of the input that is
    read would save little and take memory in proportion to that part.
    """
    return (listed_friends(adj)
            .select(pair_low("user_id", "friend_id").alias("user_a"), pair_high("user_id", "friend_id").alias("user_b"),
                    (F.col("user_id") < F.col("friend_id")).alias("by_a"))
            .repartition("user_a", "user_b").groupBy("user_a", "user_b")
            .agg((F.max("by_a") != F.min("by_a")).alias("reciprocal")))


def reciprocal_pairs(adj: DataFrame) -> DataFrame:
    """Pairs (user_a < user_b) in which each lists the other."""
    return undirected_edges(adj).where("reciprocal").select("user_a", "user_b")


def reciprocal_ends(sets: DataFrame) -> DataFrame:
    """Pairs who list each other, as the end with the shorter friend list and the other one.

    ``sets`` is the result of :func:`friend_sets`. Of equal lists, that of the lesser id is ``short``.
    """
    listed = sets.select("user_id", "friend_count", F.explode("friends").alias("friend_id"))
    by_a = F.col("user_id") < F.col("friend_id")
    pairs = (listed.groupBy(pair_low("user_id", "friend_id").alias("user_a"), pair_high("user_id", "friend_id").alias("user_b"))
             .agg(F.sum(F.when(by_a, F.col("friend_count"))).alias("n_a"), F.sum(F.when(~by_a, F.col("friend_count"))).alias("n_b"))
             .where("n_a > 0 AND n_b > 0"))
    return pairs.select(F.expr("IF(n_a <= n_b, user_a, user_b)").alias("short"), F.expr("IF(n_a <= n_b, user_b, user_a)").alias("long"))


def reciprocal_friendships(adj: DataFrame) -> DataFrame:
    """Reciprocal pairs with both ordered friend lists side by side.

    The shorter list of a pair is sent to the longer one, so that a hub's list is not
    shuffled once for each of its friends.
    """
    sets = friend_sets(adj)
    short = sets.select(F.col("user_id").alias("short"), F.col("friends").alias("of_short"))
    long = sets.select(F.col("user_id").alias("long"), F.col("friends").alias("of_long"))
    return reciprocal_ends(sets).join(short, "short").join(long, "long").select(
        F.least("short", "long").alias("user_a"), F.greatest("short", "long").alias("user_b"),
        F.expr("IF(short < long, of_short, of_long)").alias("friends_a"), F.expr("IF(short < long, of_long, of_short)").alias("friends_b"))


def one_sided_friendships(adj: DataFrame) -> DataFrame:
    """Listed friendships that the friend does not list back, and whether it has a line."""
    arcs = friend_arcs(adj)
    back = arcs.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    one_sided = arcs.join(back, ["user_id", "friend_id"], "left_anti")
    has_line = members(adj).select(F.col("user_id").alias("friend_id"),
                                   F.lit(True).alias("friend_has_line"))
    return (one_sided.join(has_line, "friend_id", "left")
            .select("user_id", "friend_id",
                    F.coalesce("friend_has_line", F.lit(False)).alias("friend_has_line")))


def member_degrees(adj: DataFrame) -> DataFrame:
    """Every id of the graph: friends it lists, members listing it, and whether it has a line.

    One aggregation over each arc seen from both ends plus each line, partially
    aggregated before the shuffle, instead of a chain of outer joins.
    """
    arcs = friend_arcs(adj)
    out_in = F.array(
        F.struct(F.col("user_id").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i"),
                 F.lit(False).alias("l")),
        F.struct(F.col("friend_id").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"),
                 F.lit(False).alias("l")))
    rows = (arcs.select(F.explode(out_in).alias("_r")).select("_r.*")
            .unionByName(adj.select(F.col("user_id").alias("id"), F.lit(0).alias("o"),
                                    F.lit(0).alias("i"), F.lit(True).alias("l"))))
    return rows.groupBy(F.col("id").alias("user_id")).agg(
        F.sum("o").cast("long").alias("friend_count"),
        F.sum("i").cast("long").alias("listed_by_count"),
        F.max("l").alias("has_line"),
    )


def member_friend_counts(adj: DataFrame) -> DataFrame:
    """Size of F(m) for every member with a line, 0 included."""
    deg = friend_arcs(adj).groupBy("user_id").agg(F.count(F.lit(1)).alias("friend_count"))
    return (members(adj).join(deg, "user_id", "left")
            .select("user_id", F.coalesce("friend_count", F.lit(0)).cast("long")
                    .alias("friend_count")))


def degree_distribution(adj: DataFrame) -> DataFrame:
    """Number of members per friend count."""
    return (member_friend_counts(adj).groupBy("friend_count")
            .agg(F.count(F.lit(1)).alias("members")))


def dangling_friend_ids(adj: DataFrame) -> DataFrame:
    """Listed ids that have no line of their own, with how many members list them."""
    arcs = friend_arcs(adj)
    listed = arcs.groupBy("friend_id").agg(F.count(F.lit(1)).alias("listed_by"))
    known = members(adj).select(F.col("user_id").alias("friend_id"))
    return listed.join(known, "friend_id", "left_anti")


def neighbour_pairs(adj: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every pair of distinct friends within one member's set, with the member (via)."""
    arcs = friend_arcs(adj)
    return pairs_within_groups(arcs, "user_id", "friend_id", block=block).select(
        "user_a", "user_b", F.col("user_id").alias("via"))


def mutual_friend_counts(adj: DataFrame, double_count: bool = False,
                         block: int = DEFAULT_BLOCK) -> DataFrame:
    """For every pair: the number of members listing both ids.

    Pairs that somebody lists together get their count; a listed friendship whose ends
    nobody lists together gets 0; other pairs do not appear.
    ``double_count`` reports twice the count: every common friend seen once from each
    member of the pair, the score older reports of this job show.
    """
    edges = friend_edges(adj).select("user_a", "user_b")
    counts = pair_totals(friend_arcs(adj), "user_id", "friend_id", edges, block=block)
    if double_count:
        counts = counts.withColumn("mutual_count", F.col("mutual_count") * 2)
    return counts


def _with_degrees(pairs: DataFrame, arcs: DataFrame) -> DataFrame:
    deg = arcs.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("user_id").alias("user_a"), F.col("d").alias("_da"))
    db = deg.select(F.col("user_id").alias("user_b"), F.col("d").alias("_db"))
    return pairs.join(da, "user_a", "left").join(db, "user_b", "left")


def common_friends(adj: DataFrame, pairs: DataFrame | None = None) -> DataFrame:
    """Common friends of each reciprocal pair (or of the given pairs).

    For a pair (a, b) only the smaller of the two friend sets is scanned: its members
    are candidates, and a semi join against the arc table keeps those the other end
    lists too. The work is the sum of min(|F(a)|, |F(b)|) over pairs rather than of
    whole lists carried along every edge. Returns user_a, user_b, mutual_friends (ids
    ordered by length then text, joined with ',', '' when none) and mutual_count.
    """
    arcs = friend_arcs(adj)
    if pairs is None:
        pairs = reciprocal_pairs(adj)
    sized = _with_degrees(pairs.select("user_a", "user_b"), arcs)
    a_smaller = F.coalesce(F.col("_da"), F.lit(0)) <= F.coalesce(F.col("_db"), F.lit(0))
    pivoted = sized.select(
        "user_a", "user_b",
        F.when(a_smaller, F.col("user_a")).otherwise(F.col("user_b")).alias("_pivot"),
        F.when(a_smaller, F.col("user_b")).otherwise(F.col("user_a")).alias("_other"))
    cand = (pivoted.join(arcs.select(F.col("user_id").alias("_pivot"), F.col("friend_id").alias("_x")),
                         "_pivot")
            .where(F.col("_x") != F.col("_other")))
    common = cand.join(arcs.select(F.col("user_id").alias("_other"), F.col("friend_id").alias("_x")),
                       ["_other", "_x"], "left_semi")
    lists = common.groupBy("user_a", "user_b").agg(F.collect_list("_x").alias("_l"))
    joined = pairs.select("user_a", "user_b").join(lists, ["user_a", "user_b"], "left")
    arr = F.coalesce(F.col("_l"), F.array().cast("array<string>"))
    return joined.select(
        "user_a", "user_b",
        F.array_join(by_length_then_text(arr), ",").alias("mutual_friends"),
        F.size(arr).cast("long").alias("mutual_count"),
    )


def mutual_friends_of_pair(adj: DataFrame, user1: str, user2: str) -> DataFrame:
    """Common friends of two members who list each other; no row otherwise.

    Only the two members' rows are read (the id filter reaches the scan), then one
    small aggregation decides reciprocity and gathers the intersection. The same id
    given twice, or a member without lines, yields no row.
    """
    u, v = str(user1), str(user2)
    if u == v:
        return (adj.sparkSession.createDataFrame([], "user_a string, user_b string, "
                                                 "mutual_friends string"))
    arcs = friend_arcs(filter_users(adj, [u, v]))
    per_friend = arcs.groupBy("friend_id").agg(F.collect_set("user_id").alias("who"))
    agg = per_friend.agg(
        F.max((F.col("friend_id") == v) & F.array_contains("who", u)).alias("u_lists_v"),
        F.max((F.col("friend_id") == u) & F.array_contains("who", v)).alias("v_lists_u"),
        F.collect_list(F.when(F.size("who") == 2, F.col("friend_id"))).alias("_common"),
    )
    lo, hi = min(u, v), max(u, v)
    return (agg.where(F.col("u_lists_v") & F.col("v_lists_u"))
            .select(F.lit(lo).alias("user_a"), F.lit(hi).alias("user_b"),
                    F.array_join(by_length_then_text(F.col("_common")), ",")
                    .alias("mutual_friends")))


def friends_of_users(adj: DataFrame, ids: list[str]) -> DataFrame:
    """Clean friend lists of the given members (ids without lines give no row)."""
    return friend_sets(filter_users(adj, [str(i) for i in ids])).select("user_id", "friends")


def shared_groups_bound(inc: DataFrame, group: str, item: str, k: int, seed_items: int = 64,
                        block: int = DEFAULT_BLOCK) -> tuple[DataFrame, int | None]:
    """Groups of every item (``_n``), and a number of groups that at least k pairs share.

    The pairs among the ``seed_items`` most frequent items are counted; the k-th largest
    count is the bound. It is None when fewer than k of them share two groups.
    """
    freq = inc.groupBy(item).agg(F.count(F.lit(1)).alias("_n"))
    seeds = freq.orderBy(F.desc("_n"), F.col(item)).limit(seed_items)
    seed_inc = inc.join(F.broadcast(seeds.select(item)), item, "left_semi")
    counts = (pairs_within_groups(seed_inc, group, item, block=block, max_group=seed_items)
              .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("_c")))
    kth = counts.orderBy(F.desc("_c")).limit(k).agg(F.min("_c").alias("tau"), F.count(F.lit(1)).alias("n")).first()
    return freq, int(kth["tau"]) if kth["n"] == k and kth["tau"] >= 2 else None


def top_pairs_by_common_groups(incidence: DataFrame, group: str, item: str, k: int,
                               left: str = "user_a", right: str = "user_b",
                               count_col: str = "mutual_count", seed_items: int = 64,
                               block: int = DEFAULT_BLOCK) -> DataFrame | None:
    """Exact top-k item pairs by the number of groups containing both, with pruning.

    A pair's count is at most the smaller of its two items' group counts. Counting the
    pairs among the ``seed_items`` most frequent items gives real counts, so the k-th
    largest of them, tau, is a lower bound of the k-th largest count overall. Every pair
    that can reach the top k therefore joins two items seen in at least tau groups;
    only those items are paired, and their counts are exact because a pair's count
    depends on nothing but the groups holding both items. The result equals ranking
    all pairs, while hubs no longer pair up all their rarely shared items.

    The distinct incidence rows are written once as a table in the shared checkpoint
    folder: the ranking makes several passes over them (seed counts, item frequencies,
    hot groups, final pairs), and each pass then scans compact Parquet instead of
    repeating the parse and the distinct shuffle.

    Returns None when fewer than k seed pairs are shared by two or more groups; the
    caller then ranks the full pair table.
    """
    inc = StateTables(incidence.sparkSession, "incidence").put(
        incidence.select(group, item).distinct(), keep=1)
    freq, tau = shared_groups_bound(inc, group, item, k, seed_items, block)
    if tau is None:
        return None
    frequent = freq.where(F.col("_n") >= tau).select(item)
    kept = inc.join(broadcast_if_small(frequent), item, "left_semi")
    counts = (pair_totals(kept, group, item, left=left, right=right, count=count_col, block=block)
              .where(F.col(count_col) >= tau))
    return counts.orderBy(F.desc(count_col), F.col(left), F.col(right)).limit(k)


def top_mutual_friend_pairs(adj: DataFrame, k: int = 10, double_count: bool = False,
                            block: int = DEFAULT_BLOCK) -> DataFrame:
    """The k pairs with the most common listers, ties by user_a then user_b.

    Uses the pruned exact ranking; falls back to ranking the full count table (which
    also holds the zero-count friendships) when fewer than k pairs share two listers.
    """
    arcs = friend_arcs(adj)
    ranked = top_pairs_by_common_groups(arcs, "user_id", "friend_id", k, block=block)
    if ranked is None:
        ranked = (mutual_friend_counts(adj, block=block)
                  .orderBy(F.desc("mutual_count"), "user_a", "user_b").limit(k))
    if double_count:
        ranked = ranked.select("user_a", "user_b", (F.col("mutual_count") * 2).alias("score"))
    return ranked


#: Sampled members that are expected to list a top pair. A pair is missed when less than half of
#: them do, which happens to one pair in exp(EVIDENCE / 8).
EVIDENCE = 200


def sampled_top_pairs(adj: DataFrame, k: int = 10, evidence: int = EVIDENCE,
                      block: int = DEFAULT_BLOCK) -> DataFrame | None:
    """About the k pairs with the most common listers, counting pairs in a sample of members only.

    At least k pairs have ``tau`` common listers, so with one member in ``tau / evidence``
    sampled, a top pair shows up about ``evidence`` times there. Pairs seen half as often
    are candidates, and only these are counted over all members; the counts returned are
    exact. The more hubs the graph has in common, the smaller the sample. Returns None
    when too few pairs share listers for a bound.
    """
    inc = StateTables(adj.sparkSession, "incidence").put(friend_arcs(adj), keep=1)
    freq, tau = shared_groups_bound(inc, "user_id", "friend_id", k, block=block)
    if tau is None:
        return None
    frequent = freq.where(F.col("_n") >= tau).select("friend_id")
    share = min(1.0, evidence / tau)
    sample = inc.where(F.pmod(F.xxhash64("user_id", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    seen = pair_totals(sample.join(broadcast_if_small(frequent), "friend_id", "left_semi"), "user_id", "friend_id", block=block)
    likely = seen.where(F.col("mutual_count") >= share * tau / (2 if share < 1 else 1))
    if share < 1:
        # Members who list the first id of a candidate, and of those the ones who list the second.
        first = likely.select("user_a", "user_b").join(inc.withColumnRenamed("friend_id", "user_a"), "user_a")
        both = first.join(inc.withColumnRenamed("friend_id", "user_b"), ["user_id", "user_b"], "left_semi")
        likely = both.groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("mutual_count"))
    return likely.orderBy(F.desc("mutual_count"), "user_a", "user_b").limit(k)


def oriented_edges(adj: DataFrame) -> DataFrame:
    """Undirected edges pointed from the lower to the higher (degree, id) end.

    Every node then has at most about sqrt(2|E|) out-neighbours, which bounds the
    wedges built per node for triangle counting.
    """
    edges = undirected_edges(adj).select("user_a", "user_b")
    ends = edges.select(F.explode(F.array("user_a", "user_b")).alias("v"))
    deg = ends.groupBy("v").agg(F.count(F.lit(1)).alias("d"))
    da = deg.select(F.col("v").alias("user_a"), F.col("d").alias("_da"))
    db = deg.select(F.col("v").alias("user_b"), F.col("d").alias("_db"))
    e = edges.join(da, "user_a").join(db, "user_b")
    a_first = (F.col("_da") < F.col("_db")) | ((F.col("_da") == F.col("_db")) &
                                               (F.col("user_a") < F.col("user_b")))
    return e.select(
        F.when(a_first, F.col("user_a")).otherwise(F.col("user_b")).alias("src"),
        F.when(a_first, F.col("user_b")).otherwise(F.col("user_a")).alias("dst"))


def triangles(adj: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Every triangle of the undirected graph once, as (x, y, z) ids."""
    edges = undirected_edges(adj).select("user_a", "user_b")
    out = oriented_edges(adj)
    wedges = pairs_within_groups(out, "src", "dst", "y", "z", block)
    closed = wedges.join(edges.select(F.col("user_a").alias("y"), F.col("user_b").alias("z")),
                         ["y", "z"], "left_semi")
    return closed.select(F.col("src").alias("x"), "y", "z")


def graph_degrees(adj: DataFrame) -> DataFrame:
    """Number of neighbours of every id with at least one undirected edge."""
    edges = undirected_edges(adj).select("user_a", "user_b")
    ends = edges.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
    return ends.groupBy("user_id").agg(F.count(F.lit(1)).cast("long").alias("degree"))


def triangle_counts(adj: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Triangles through every id with an edge (0 included)."""
    tri = triangles(adj, block)
    corners = tri.select(F.explode(F.array("x", "y", "z")).alias("user_id"))
    per = corners.groupBy("user_id").agg(F.count(F.lit(1)).alias("_t"))
    return (graph_degrees(adj).join(per, "user_id", "left")
            .select("user_id", F.coalesce("_t", F.lit(0)).cast("long").alias("triangles")))


def total_triangles(adj: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """One row with the number of triangles of the graph."""
    return triangles(adj, block).agg(F.count(F.lit(1)).cast("long").alias("triangles"))


def local_clustering(adj: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Degree, triangles and clustering coefficient of every id with an edge."""
    tc = triangle_counts(adj, block)
    deg = graph_degrees(adj)
    d = F.col("degree")
    return deg.join(tc, "user_id").select(
        "user_id", "degree", "triangles",
        F.when(d > 1, F.col("triangles") / (d * (d - 1) / 2)).alias("clustering"))


def friend_recommendations(adj: DataFrame, k: int = 10, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Up to k non-friends per member, ranked by common listers then id.

    One aggregation per unordered pair yields the common-lister count and whether
    either end lists the other (friend arcs enter as links). Each pair is then
    read from both ends and friends are dropped. ``row_number() <= k`` lets Spark cut
    every id's candidates to k per task before the shuffle of the ranking window;
    only then are ids without lines removed.
    """
    arcs = friend_arcs(adj)
    links = arcs.select(
        pair_low("user_id", "friend_id").alias("user_a"),
        pair_high("user_id", "friend_id").alias("user_b"),
        (F.col("user_id") < F.col("friend_id")).alias("ab"),
        (F.col("user_id") > F.col("friend_id")).alias("ba"))
    counts = pair_totals(arcs, "user_id", "friend_id", links, block=block).where(F.col("mutual_count") >= 1)
    both = counts.select(F.explode(F.array(
        F.struct(F.col("user_a").alias("user_id"), F.col("user_b").alias("candidate_id"),
                 "mutual_count", F.col("ab").alias("listed")),
        F.struct(F.col("user_b").alias("user_id"), F.col("user_a").alias("candidate_id"),
                 "mutual_count", F.col("ba").alias("listed")))).alias("_r")).select("_r.*")
    w = Window.partitionBy("user_id").orderBy(F.desc("mutual_count"), F.col("candidate_id"))
    ranked = (both.where(~F.col("listed"))
              .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    # A member's ranking does not depend on whether it has lines, so the membership
    # filter runs after the per-member limit, on at most k rows per id.
    return (ranked.join(members(adj), "user_id", "left_semi")
            .select("user_id", "candidate_id", F.col("mutual_count").cast("long"),
                    F.col("rank").cast("int")))
