"""The follower graph: degrees, mutual and two-hop reach, communities and influence.

Edges are distinct (follower_uid, followed_uid) pairs. The iterative algorithms keep every
iteration a DataFrame job (join + aggregate) and cut the lineage with reliable checkpoints in the
shared checkpoint folder, so plans stay short and a lost executor recomputes at most one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.hubs import PAIRS_PER_TASK, join_hubs
from shelfspark.session import ensure_checkpoint_dir, stored
from shelfspark.sources.tables import Tables, tables


def edges(t: Tables, drop_self: bool = True) -> DataFrame:
    """Distinct (src, dst) follow edges with both sides non-null."""
    e = (t.follows.select(F.col("follower_uid").alias("src"), F.col("followed_uid").alias("dst"))
         .filter(F.col("src").isNotNull() & F.col("dst").isNotNull()))
    if drop_self:
        e = e.filter(F.col("src") != F.col("dst"))
    return e.distinct()


def follower_counts(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """In-degree: distinct non-null followers of every followed uid (self-follows count)."""
    t = tables(spark, source)
    return (t.follows.filter(F.col("followed_uid").isNotNull())
            .groupBy(F.col("followed_uid").alias("uid"))
            .agg(F.count_distinct("follower_uid").alias("followers")))


FOLLOWER_COUNTS_SQL = """
SELECT followed_uid AS uid, count(DISTINCT follower_uid) AS followers
FROM follows WHERE followed_uid IS NOT NULL GROUP BY followed_uid
"""


def followers_of_user(spark: SparkSession, source: "str | Tables", uid: int | None = None) -> DataFrame:
    """Everyone following one user, with names and first follow time; ``uid`` defaults to the lowest followed uid."""
    t = tables(spark, source)
    who = t.follows.agg(F.min("followed_uid")).scalar() if uid is None else F.lit(uid)
    mine = (t.follows.filter((F.col("followed_uid") == who) & F.col("follower_uid").isNotNull())
            .groupBy("follower_uid").agg(F.min("followed_at").alias("first_followed_at")))
    names = t.users.select(F.col("uid").alias("follower_uid"), "name")
    return mine.join(names, "follower_uid", "left").select("follower_uid", "name", "first_followed_at")


FOLLOWERS_OF_USER_SQL = """
SELECT s.follower_uid, any_value(u.name) AS name, min(s.followed_at) AS first_followed_at
FROM follows s LEFT JOIN users u ON u.uid = s.follower_uid
WHERE s.followed_uid = (SELECT min(followed_uid) FROM follows) AND s.follower_uid IS NOT NULL
GROUP BY s.follower_uid
"""


def mutual_follows(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Unordered pairs of distinct users following each other.

    Each edge is keyed by its unordered pair; a pair is mutual when both directions occur,
    which one aggregate finds without joining the edge list to itself.
    """
    t = tables(spark, source)
    e = edges(t)
    return (e.select(F.least("src", "dst").alias("uid_low"), F.greatest("src", "dst").alias("uid_high"),
                     (F.col("src") < F.col("dst")).alias("forward"))
            .groupBy("uid_low", "uid_high").agg(F.count_distinct("forward").alias("directions"))
            .filter(F.col("directions") == 2).select("uid_low", "uid_high"))


MUTUAL_FOLLOWS_SQL = """
SELECT DISTINCT a.follower_uid AS uid_low, a.followed_uid AS uid_high
FROM follows a JOIN follows b ON a.follower_uid = b.followed_uid AND a.followed_uid = b.follower_uid
WHERE a.follower_uid < a.followed_uid
"""


def follow_reach_two_hops(spark: SparkSession, source: "str | Tables", pairs_per_part: int = PAIRS_PER_TASK) -> DataFrame:
    """Per follower: users followed directly, and users reached through one or two follows.

    The two-hop paths are one join of the edge list with itself on the middle user; a user in the
    middle of more than ``pairs_per_part`` paths is split over several tasks.
    Every reached pair is reduced to distinct (uid, target) before counting. The distinct edge
    list feeds four branches, so it is stored once.
    """
    t = tables(spark, source)
    e = stored(edges(t))
    followers = (t.follows.filter(F.col("follower_uid").isNotNull())
                 .select(F.col("follower_uid").alias("uid")).distinct())
    direct = e.groupBy(F.col("src").alias("uid")).agg(F.count(F.lit(1)).alias("direct"))
    second = (join_hubs(e.select(F.col("src").alias("uid"), F.col("dst").alias("middle")),
                        e.select(F.col("src").alias("middle"), F.col("dst").alias("target")), "middle", pairs_per_part)
              .select("uid", "target").filter(F.col("uid") != F.col("target")))
    reached = (e.select(F.col("src").alias("uid"), F.col("dst").alias("target")).unionByName(second)
               .distinct().groupBy("uid").agg(F.count(F.lit(1)).alias("reach")))
    return (followers.join(direct, "uid", "left").join(reached, "uid", "left")
            .select("uid", F.coalesce("direct", F.lit(0)).cast("bigint").alias("direct"),
                    F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach")))


FOLLOW_REACH_TWO_HOPS_SQL = """
WITH e AS (SELECT DISTINCT follower_uid AS src, followed_uid AS dst FROM follows
           WHERE follower_uid IS NOT NULL AND followed_uid IS NOT NULL AND follower_uid <> followed_uid),
r AS (SELECT src AS uid, dst AS target FROM e
      UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src WHERE a.src <> b.dst)
SELECT f.uid,
  (SELECT count(*) FROM e WHERE e.src = f.uid) AS direct,
  (SELECT count(*) FROM r WHERE r.uid = f.uid) AS reach
FROM (SELECT DISTINCT follower_uid AS uid FROM follows WHERE follower_uid IS NOT NULL) f
"""


def _checkpointed(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


# Rows of the edge list per task of an iteration; larger tables use all configured shuffle partitions.
EDGES_PER_TASK = 25_000


@contextmanager
def _fixed_layout(spark: SparkSession, rows: int) -> Iterator[None]:
    """Checkpoints made inside remember how they are partitioned and sorted.

    Later joins and aggregates on that key read them as they lie. Spark forgets the layout if the plan
    behind a checkpoint was adaptive. Without that, small tables get few partitions by their ``rows``.
    """
    kept = {name: spark.conf.get(name) for name in ("spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")}
    parts = min(int(kept["spark.sql.shuffle.partitions"]), rows // EDGES_PER_TASK + 1)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", str(parts))
    try:
        yield
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)


class _Iterate:
    """Keeps each iteration's result as a reliable checkpoint in the shared checkpoint folder.

    An iteration reads the previous result more than once (for the new values and for the
    change test), so without cutting the lineage every step the logical plan would double per
    iteration. A checkpoint makes the next plan start from the stored files, and a lost
    executor recomputes at most one iteration. The convergence figures are observed while the
    checkpoint is written, at the top of its final stage (so retried tasks count once), which
    makes every iteration a single Spark job.
    """

    def __init__(self):
        self.step = 0

    def keep(self, df: DataFrame, *metrics, without: str = "") -> tuple[DataFrame, dict]:
        """The checkpoint and its figures; a column that only the figures need is left out."""
        self.step += 1
        obs = Observation(f"iteration_{self.step}")
        kept = df.observe(obs, *metrics).drop(without).checkpoint(eager=True)
        return kept, obs.get


def follower_communities(spark: SparkSession, source: "str | Tables") -> DataFrame:
    """Connected components of the undirected follow graph, labelled by their smallest uid.

    Min-label propagation with hooking and pointer jumping: each round every node takes the
    smallest label among itself and its neighbours and offers it to the node that its old label
    names, then takes the label of its label. So whole groups join in one round, and a chain of
    any numbering needs few rounds. Each round is one job, which writes the round's checkpoint and
    counts the changed labels on the way. The loop ends only when no label changes.
    """
    t = tables(spark, source)
    ensure_checkpoint_dir(spark)
    e = edges(t)
    und = _checkpointed(
        e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
        .repartition("src"))
    nodes = (t.follows.select(F.col("follower_uid").alias("uid"))
             .unionByName(t.follows.select(F.col("followed_uid").alias("uid")))
             .filter(F.col("uid").isNotNull()).distinct())
    labels = _checkpointed(
        nodes.join(und.groupBy(F.col("src").alias("uid")).agg(F.min("dst").alias("m")), "uid", "left")
        .select("uid", F.least("uid", F.coalesce("m", "uid")).alias("label")))
    it = _Iterate()
    while True:
        seen = (und.join(labels.withColumnRenamed("uid", "src"), "src")
                .groupBy(F.col("dst").alias("uid")).agg(F.min("label").alias("m")))
        hooked = labels.join(seen, "uid").groupBy("label").agg(F.min("m").alias("m")).select(F.col("label").alias("uid"), "m")
        offered = seen.unionByName(hooked).groupBy("uid").agg(F.min("m").alias("m"))
        stepped = (labels.join(offered, "uid", "left")
                   .select("uid", F.col("label").alias("old"),
                           F.least("label", F.coalesce("m", "label")).alias("label")))
        jumped = (stepped.alias("a")
                  .join(stepped.select("uid", "label").alias("b"), F.col("a.label") == F.col("b.uid"), "left")
                  .select(F.col("a.uid"), F.col("a.old"),
                          F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")))
        kept, seen_now = it.keep(jumped, F.sum((F.col("label") != F.col("old")).cast("long")).alias("changed"))
        labels = kept.select("uid", "label")
        if not seen_now["changed"]:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select("uid", F.col("label").alias("community"), F.col("size").cast("bigint")))


# Reachability closure in DuckDB: every node reaches itself and its neighbours' reach.
FOLLOWER_COMMUNITIES_SQL = """
WITH RECURSIVE
e AS (SELECT follower_uid AS a, followed_uid AS b FROM follows
      WHERE follower_uid IS NOT NULL AND followed_uid IS NOT NULL AND follower_uid <> followed_uid
      UNION
      SELECT followed_uid, follower_uid FROM follows
      WHERE follower_uid IS NOT NULL AND followed_uid IS NOT NULL AND follower_uid <> followed_uid),
n AS (SELECT follower_uid AS uid FROM follows WHERE follower_uid IS NOT NULL
      UNION SELECT followed_uid FROM follows WHERE followed_uid IS NOT NULL),
r(uid, other) AS (SELECT uid, uid FROM n UNION SELECT r.uid, e.b FROM r JOIN e ON r.other = e.a),
c AS (SELECT uid, min(other) AS community FROM r GROUP BY uid)
SELECT uid, community, count(*) OVER (PARTITION BY community) AS size FROM c
"""


def next_ranks(follows: DataFrame, ranks: DataFrame, base: float, damping: float) -> DataFrame:
    """One step of PageRank: (uid, deg, old, rank) from (uid, deg, rank).

    ``follows`` lies by ``src`` and ``ranks`` by ``uid``. So only what each user passes on is shuffled,
    summed per target beforehand; the merge hints keep Spark from sending whole tables to every task.
    """
    shares = ranks.select(F.col("uid").alias("src"), (F.col("rank") / F.col("deg")).alias("share"))
    passed = (follows.join(shares.hint("merge"), "src")
              .groupBy(F.col("dst").alias("uid")).agg(F.sum("share").alias("c")))
    return (ranks.withColumnRenamed("rank", "old").join(passed.hint("merge"), "uid", "left")
            .select("uid", "deg", "old", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank")))


def reader_influence_rank(spark: SparkSession, source: "str | Tables", damping: float = 0.85,
                          tol: float = 1e-9, max_iter: int = 500,
                          initial: DataFrame | None = None) -> DataFrame:
    """PageRank over the follow graph with uniform teleport and dangling mass spread evenly.

    Each iteration is one job with one shuffle (:func:`next_ranks`): edges and ranks are stored by
    user once and stay where they are. Writing the iteration's checkpoint also observes the largest
    relative change and the next dangling mass. Iterations stop when every score moved by less than
    ``tol`` relative to itself; a run that has not settled after ``max_iter`` iterations fails.

    ``initial`` (uid, rank), for example yesterday's result, is a warm start: nodes it lacks
    start at 1/N and the vector is rescaled to sum to 1. The fixed point does not depend on the
    start, only the number of iterations does.
    """
    t = tables(spark, source)
    ensure_checkpoint_dir(spark)
    nodes = (t.follows.select(F.col("follower_uid").alias("uid"))
             .unionByName(t.follows.select(F.col("followed_uid").alias("uid")))
             .filter(F.col("uid").isNotNull()).distinct())
    with _fixed_layout(spark, t.follows.count()):
        follows = _checkpointed(edges(t).repartition("src").sortWithinPartitions("src"))
        out_deg = follows.groupBy(F.col("src").alias("uid")).agg(F.count(F.lit(1)).alias("deg"))
        start = _checkpointed(nodes.join(out_deg.hint("merge"), "uid", "left"))
        dangling = F.col("deg").isNull()
        first = start.agg(F.count(F.lit(1)).alias("n"), F.count_if(dangling).alias("d")).first()
        n = first["n"]
        if n == 0:
            return start.select("uid", F.lit(0.0).alias("rank"))
        if initial is None:
            ranks = start.withColumn("rank", F.lit(1.0 / n))
            dangling_mass = first["d"] / n
        else:
            seeded = start.join(initial.select("uid", F.col("rank").alias("seed")).hint("merge"), "uid", "left").withColumn(
                "seed", F.coalesce(F.greatest(F.col("seed"), F.lit(0.0)), F.lit(1.0 / n)))
            ranks = stored(seeded.withColumn(
                "rank", F.col("seed") / seeded.agg(F.sum("seed")).scalar()).drop("seed"))
            dangling_mass = ranks.filter(dangling).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
        it = _Iterate()
        for _ in range(max_iter):
            base = (1.0 - damping) / n + damping * dangling_mass / n
            ranks, stats = it.keep(next_ranks(follows, ranks, base, damping),
                                   F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("rel"),
                                   F.sum(F.when(dangling, F.col("rank")).otherwise(0.0)).alias("d"), without="old")
            dangling_mass = stats["d"] or 0.0
            if stats["rel"] is not None and stats["rel"] < tol:
                return ranks.select("uid", "rank")
    raise RuntimeError(f"ranks still change by more than {tol} after {max_iter} iterations; raise max_iter or tol")
