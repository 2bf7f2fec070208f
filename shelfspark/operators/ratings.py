"""Ratings freed from the habits of strict and generous reviewers, and what readers would give to other books."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from shelfspark.session import ensure_checkpoint_dir, stored
from shelfspark.sources.tables import Tables, tables

# Effects are exact to about this many stars.
PRECISION = 1e-10


@dataclass(frozen=True)
class Effects:
    """What moves ratings off their overall ``mean``: ``books`` (isbn, reviews, mean_rating, effect) and ``readers`` (uid, read, effect).

    ``pairs`` holds the reviewed books of each reader (isbn, uid, k reviews).
    """

    mean: float
    books: DataFrame
    readers: DataFrame
    pairs: DataFrame


def reviews_of(t: Tables) -> DataFrame:
    """Posts that rate a book."""
    return t.posts.filter((F.col("kind") == F.lit("review")) & F.col("isbn").isNotNull() & F.col("rating").isNotNull())


def rating_effects(reviews: DataFrame, strength: float = 5.0, max_steps: int = 1000) -> Effects | None:
    """Book and reader effects with the least squared error, held back by ``strength`` times their own squares.

    A reader's effect follows from those of the books they reviewed, so only the books' are unknown. They
    solve a linear system, here by conjugate gradients: the system is never built, each step is one job
    that sends every book's value to its readers and back, and both scalar products are observed
    while its checkpoint is written. The number of steps grows slowly with the reviews per book and reader. None without reviews.
    """
    ensure_checkpoint_dir(reviews.sparkSession)
    mean = reviews.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    pairs = stored(reviews.groupBy("isbn", "uid").agg(F.count(F.lit(1)).alias("k"), F.sum(F.col("rating") - F.lit(mean)).alias("off")))
    readers = stored(pairs.groupBy("uid").agg(F.sum("k").alias("n"), F.count(F.lit(1)).alias("read"), F.sum("off").alias("off")))
    links = stored(pairs.join(readers.select("uid", (F.lit(1.0) / (F.col("n") + strength)).alias("share")), "uid").select("isbn", "uid", "k", "share"))

    def returned(values: DataFrame) -> DataFrame:
        """Per book, what its readers' effects change when books (isbn, value) have these effects."""
        swayed = links.join(values, "isbn").groupBy("uid").agg(F.sum(F.col("k") * F.col("share") * F.col("value")).alias("sway"))
        return links.join(swayed, "uid").groupBy("isbn").agg(F.sum(F.col("k") * F.col("sway")).alias("back"))

    def step(rows: DataFrame) -> tuple[DataFrame, dict]:
        """Apply the system to the residual ``r`` scaled by each book's weight, and keep the result as ``w``."""
        seen = Observation()
        scaled = F.col("r") / F.col("weight")
        kept = (rows.join(returned(rows.select("isbn", scaled.alias("value"))), "isbn").withColumn("w", F.col("r") - F.col("back")).drop("back")
                .observe(seen, F.sum(F.col("r") * scaled).alias("rr"), F.sum(F.col("w") * scaled).alias("wr"), F.max(F.abs(scaled)).alias("most"))
                .checkpoint(eager=True))
        return kept, seen.get

    books = pairs.groupBy("isbn").agg(F.sum("k").alias("n"), F.sum("off").alias("off"))
    habits = (links.join(readers.select("uid", "off"), "uid").groupBy("isbn").agg(F.sum(F.col("k") * F.col("share") * F.col("off")).alias("habit")))
    zero = F.lit(0.0)
    rows, now = step(stored(books.join(habits, "isbn").select(
        "isbn", "n", "off", (F.col("n") + F.lit(float(strength))).alias("weight"), (F.col("off") - F.col("habit")).alias("r"),
        zero.alias("x"), zero.alias("p"), zero.alias("q"))))
    turn, length = 0.0, now["rr"] / now["wr"] if now["wr"] else 0.0
    for _ in range(max_steps):
        if now["most"] <= PRECISION:
            break
        moved = (rows.withColumn("p", F.col("r") / F.col("weight") + F.lit(turn) * F.col("p")).withColumn("q", F.col("w") + F.lit(turn) * F.col("q"))
                 .withColumn("x", F.col("x") + F.lit(length) * F.col("p")).withColumn("r", F.col("r") - F.lit(length) * F.col("q")).drop("w"))
        before = now["rr"]
        rows, now = step(moved)
        turn = now["rr"] / before
        below = now["wr"] - turn * now["rr"] / length
        length = now["rr"] / below if below else 0.0
    else:
        raise RuntimeError(f"rating effects have not settled after {max_steps} steps")
    swayed = links.join(rows.select("isbn", "x"), "isbn").groupBy("uid").agg(F.sum(F.col("k") * F.col("share") * F.col("x")).alias("sway"))
    return Effects(mean, rows.select("isbn", F.col("n").alias("reviews"), (F.lit(mean) + F.col("off") / F.col("n")).alias("mean_rating"), F.col("x").alias("effect")),
                   readers.join(swayed, "uid").select("uid", "read", (F.col("off") / (F.col("n") + F.lit(strength)) - F.col("sway")).alias("effect")),
                   pairs.select("isbn", "uid", "k"))


def adjusted_book_ratings(spark: SparkSession, source: "str | Tables", strength: float = 5.0) -> DataFrame:
    """Per reviewed book: its reviews, their plain mean, and the mean without its reviewers' habits.

    Books with few reviews stay near the overall mean; ``strength`` says how many reviews it counts for.
    """
    found = rating_effects(reviews_of(tables(spark, source)), strength)
    if found is None:
        return spark.createDataFrame([], "isbn string, reviews bigint, mean_rating double, adjusted_rating double")
    return found.books.select("isbn", "reviews", "mean_rating", (F.lit(found.mean) + F.col("effect")).alias("adjusted_rating"))


def predicted_ratings(later: DataFrame, found: Effects, least: int, most: int) -> DataFrame:
    """Reviews with the rating expected of their reader for their book; unknown readers and books have no effect."""
    effect = lambda rows, key, name: rows.select(key, F.col("effect").alias(name))
    none = F.lit(0.0)
    expected = F.lit(found.mean) + F.coalesce("_book", none) + F.coalesce("_reader", none)
    return (later.join(effect(found.books, "isbn", "_book"), "isbn", "left").join(effect(found.readers, "uid", "_reader"), "uid", "left")
            .select("pid", "uid", "isbn", "rating", F.greatest(F.lit(float(least)), F.least(F.lit(float(most)), expected)).alias("predicted")))


def suggested_books(found: Effects, k: int = 10) -> DataFrame:
    """For every reviewer, the ``k`` books with the highest expected rating that they have not reviewed.

    A reader's effect moves all their expectations alike, so the books come in one order for everybody. A
    reader of n books finds ``k`` others among its first n + k, and no list is longer than that of the most active reviewer.
    """
    longest = (found.readers.agg(F.max("read")).first()[0] or 0) + k
    first = found.books.orderBy(F.desc("effect"), "isbn").limit(longest)
    ranked = first.select("isbn", F.col("effect").alias("book"), F.row_number().over(Window.orderBy(F.desc("effect"), "isbn")).cast("bigint").alias("place"))
    open_ = (found.readers.withColumn("place", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("read") + k))).join(ranked, "place")
             .join(found.pairs.select("uid", "isbn"), ["uid", "isbn"], "left_anti"))
    return (open_.withColumn("rank", F.row_number().over(Window.partitionBy("uid").orderBy("place"))).filter(F.col("rank") <= k)
            .select("uid", "rank", "isbn", (F.lit(found.mean) + F.col("book") + F.col("effect")).alias("predicted")))
