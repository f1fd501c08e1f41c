"""Named friendship-graph queries over the ``friend_lists`` table.

Each function takes a session and the folder holding the tables (``<base>/<name>.parquet``)
and returns a lazy DataFrame; parameters have defaults so every query can run as is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithweave.operators import graph, iterative, sketches
from kithweave.sources.tables import friend_lists, read_table

# The member whose distances the separation query reports by default: the first hub.
DEFAULT_SOURCE = "0"
# Members whose lists the friends-of-users query returns by default: the four hubs.
DEFAULT_USERS = ("0", "1", "2", "3")


def read_friend_lists(spark: SparkSession, base: str) -> DataFrame:
    """One row per member with its clean, ordered friend set and its size."""
    return graph.friend_sets(friend_lists(spark, base))


def default_pair(adj: DataFrame) -> tuple[str, str]:
    """A reciprocal pair to query when none is given: the smallest pair of the hubs
    "0" to "3" whose members list each other, else the smallest reciprocal pair."""
    hubs = graph.filter_users(adj, list(DEFAULT_USERS))
    for source in (hubs, adj):
        row = (graph.friend_arcs(source).alias("x")
               .join(graph.friend_arcs(adj).alias("y"),
                     (F.col("x.user_id") == F.col("y.friend_id")) &
                     (F.col("x.friend_id") == F.col("y.user_id")))
               .where(F.col("x.user_id") < F.col("x.friend_id"))
               .select("x.user_id", "x.friend_id")
               .orderBy("user_id", "friend_id").limit(1).collect())
        if row:
            return row[0][0], row[0][1]
    return DEFAULT_USERS[0], DEFAULT_USERS[1]


def mutual_friends_of_pair(spark: SparkSession, base: str, user1: str | None = None,
                           user2: str | None = None) -> DataFrame:
    """Common friends of two members who list each other (one row, or none)."""
    adj = friend_lists(spark, base)
    if user1 is None or user2 is None:
        user1, user2 = default_pair(adj)
    return graph.mutual_friends_of_pair(adj, user1, user2)


def mutual_friend_counts(spark: SparkSession, base: str) -> DataFrame:
    """Common-lister count of every pair listed together, plus 0 for bare friendships."""
    return graph.mutual_friend_counts(friend_lists(spark, base))


def top_mutual_friend_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k pairs with the most common friends, in rank order."""
    return graph.top_mutual_friend_pairs(friend_lists(spark, base), k)


def top_mutual_friend_pairs_doubled(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The same k pairs with score = twice the count (each common friend seen once from
    either member of the pair), the score older reports of this job show."""
    return graph.top_mutual_friend_pairs(friend_lists(spark, base), k, double_count=True)


def approx_top_mutual_friend_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """About the top k pairs, found in a sample of members that shrinks as hubs grow."""
    adj = friend_lists(spark, base)
    ranked = graph.sampled_top_pairs(adj, k)
    if ranked is None:
        ranked = graph.top_mutual_friend_pairs(adj, k)
    return ranked.select("user_a", "user_b", F.col("mutual_count").alias("count_estimate"))


def friend_edges(spark: SparkSession, base: str) -> DataFrame:
    """One row per listed friendship (member, friend) with its unordered pair key."""
    return graph.friend_edges(friend_lists(spark, base))


def neighbour_pairs(spark: SparkSession, base: str) -> DataFrame:
    """Every pair of distinct friends in one member's set, with that member (via)."""
    return graph.neighbour_pairs(friend_lists(spark, base))


def reciprocal_friendships(spark: SparkSession, base: str) -> DataFrame:
    """Pairs who list each other, with both ordered friend lists side by side."""
    return graph.reciprocal_friendships(friend_lists(spark, base))


def common_friends_all_pairs(spark: SparkSession, base: str) -> DataFrame:
    """The single-pair common-friends job for every reciprocal pair at once."""
    return graph.common_friends(friend_lists(spark, base))


def friends_of_users(spark: SparkSession, base: str, ids: list[str] | None = None) -> DataFrame:
    """Ordered friend sets of the given members (default: the hubs "0" to "3")."""
    return graph.friends_of_users(friend_lists(spark, base), list(ids or DEFAULT_USERS))


def one_sided_friendships(spark: SparkSession, base: str) -> DataFrame:
    """Listed friendships the friend does not list back: a symmetry check."""
    return graph.one_sided_friendships(friend_lists(spark, base))


def dangling_friend_ids(spark: SparkSession, base: str) -> DataFrame:
    """Listed ids without an adjacency line, with how many members list them."""
    return graph.dangling_friend_ids(friend_lists(spark, base))


def member_degrees(spark: SparkSession, base: str) -> DataFrame:
    """Out-degree, in-degree and has-line flag of every id of the graph."""
    return graph.member_degrees(friend_lists(spark, base))


def degree_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Number of members for each friend-set size, 0 included."""
    return graph.degree_distribution(friend_lists(spark, base))


def top_connected_members(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k members with the largest friend sets, ties by id."""
    counts = graph.member_friend_counts(friend_lists(spark, base))
    return counts.orderBy(F.desc("friend_count"), F.col("user_id")).limit(k)


def undirected_friend_edges(spark: SparkSession, base: str) -> DataFrame:
    """The symmetric edge list, marking edges both ends list."""
    return graph.undirected_edges(friend_lists(spark, base))


def triangle_counts(spark: SparkSession, base: str) -> DataFrame:
    """Triangles through every id that has an edge."""
    return graph.triangle_counts(friend_lists(spark, base))


def total_triangles(spark: SparkSession, base: str) -> DataFrame:
    """The number of triangles of the undirected graph (one row)."""
    return graph.total_triangles(friend_lists(spark, base))


def local_clustering(spark: SparkSession, base: str) -> DataFrame:
    """Degree, triangles and local clustering coefficient of every id with an edge."""
    return graph.local_clustering(friend_lists(spark, base))


def friend_recommendations(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """Up to k non-friends per member by common listers (people you may know)."""
    return graph.friend_recommendations(friend_lists(spark, base), k)


def friend_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected component of every id, named by its least id."""
    return iterative.connected_components(friend_lists(spark, base))


def degrees_of_separation(spark: SparkSession, base: str, source: str = DEFAULT_SOURCE) -> DataFrame:
    """Hop distance from ``source`` (default hub "0") to every reachable id."""
    return iterative.shortest_hops(friend_lists(spark, base), source)


def friend_pagerank(spark: SparkSession, base: str) -> DataFrame:
    """PageRank of every id over the directed 'lists as friend' graph."""
    return iterative.pagerank(friend_lists(spark, base))


def k_core_numbers(spark: SparkSession, base: str) -> DataFrame:
    """Core number of every id with an edge."""
    return iterative.core_numbers(friend_lists(spark, base))


def friend_communities(spark: SparkSession, base: str) -> DataFrame:
    """Label-propagation community of every id, with the community's size."""
    return iterative.label_communities(friend_lists(spark, base))


def approx_friends_of_friends_counts(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct friends of friends per member, from theta sketches."""
    return sketches.approx_friends_of_friends(friend_lists(spark, base))


def friend_link_prediction(spark: SparkSession, base: str) -> DataFrame:
    """Likelihood that two members who share a friend but are not friends become friends."""
    from kithweave.operators.learn import link_model

    scored, _ = link_model(friend_lists(spark, base))
    return scored


def mutual_friends_by_pair_files(spark: SparkSession, base: str, out_dir: str | None = None,
                                 n: int = 8) -> DataFrame:
    """Write common friends of all reciprocal pairs as ``n`` keyed text files.

    Every pair's line lands in exactly one file (hash partitioning on the pair into
    ``n`` buckets, one file per non-empty bucket) and lines are sorted by pair within
    each file. The folder is replaced. The returned
    rows are read back from the written files, so they show exactly what was written.
    """
    from kithweave.operators.relational import cluster_by_pair
    from kithweave.session import work_dir
    from kithweave.sources.text import write_keyed

    out = out_dir or work_dir(spark, "pair-files")
    rows = graph.common_friends(friend_lists(spark, base))
    write_keyed(cluster_by_pair(rows, n, ["user_a", "user_b"]), out,
                ["user_a", "user_b"], ["mutual_friends"])
    return read_pair_lines(spark, out)


def read_pair_lines(spark: SparkSession, path: str) -> DataFrame:
    """Parse ``user_a,user_b<TAB>id,id,...`` lines back into pair rows with the list size."""
    lines = spark.read.text(path).where(F.length("value") > 0)
    parts = F.split(F.col("value"), "\t", 2)
    key = F.split(F.get(parts, 0), ",", 2)
    lst = F.coalesce(F.get(parts, 1), F.lit(""))
    return lines.select(
        F.get(key, 0).alias("user_a"), F.get(key, 1).alias("user_b"),
        lst.alias("mutual_friends"),
        F.when(lst == "", F.lit(0)).otherwise(F.size(F.split(lst, ",", -1))).cast("long")
        .alias("mutual_count"))


def friendship_changes(spark: SparkSession, base: str) -> DataFrame:
    """Friendships added to or removed from members' lists since the first snapshot."""
    return graph.friendship_changes(friend_lists(spark, base), read_table(spark, base, "friend_lists_later"))
