"""What shoppers do over time: visits, products looked at together, open carts and returning on later days.

Input is the click stream (``seq, user_id, item_id, category_id, behavior, ts_s``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.epoch import day_of_epoch_seconds, floor_div
from eventlens.operators.dedup import one_per_seq
from eventlens.operators.ranking import top_k

PAGE_VIEW, CART, PURCHASE = "pv", "cart", "buy"
DAY = 86400


def user_sessions(behavior: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Visits of each user, ended by more than ``gap_s`` seconds of silence.

    Returns ``user_id, session_start, session_end, events, views, purchases, items``.
    Events of one user within the same ``gap_s`` seconds always belong to one
    visit, so they are folded into slots of that width first.  Only the first
    and last time of each slot decide where visits end: a very active user
    has no more slots than others who come as regularly.
    """
    rows = behavior.where(F.col("user_id").isNotNull() & F.col("ts_s").isNotNull())
    is_a = lambda kind: F.coalesce(F.col("behavior") == kind, F.lit(False)).cast("int")
    events = one_per_seq(rows.select("seq", "user_id", "item_id", "ts_s", is_a(PAGE_VIEW).alias("view"), is_a(PURCHASE).alias("purchase")))
    sums = lambda: [F.sum(c).alias(c) for c in ("events", "views", "purchases")]
    looks = events.groupBy("user_id", floor_div("ts_s", gap_s).alias("slot"), "item_id").agg(
        F.count("*").alias("events"), F.sum("view").alias("views"), F.sum("purchase").alias("purchases"), F.min("ts_s").alias("lo"), F.max("ts_s").alias("hi")
    )
    slots = looks.groupBy("user_id", "slot").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    in_order = Window.partitionBy("user_id").orderBy("slot")
    silence = F.col("lo") - F.lag("hi").over(in_order)
    opened = slots.withColumn("opens", F.when(silence.isNull() | (silence > gap_s), F.col("lo")))
    visits = opened.select("user_id", "slot", F.max("opens").over(in_order).alias("session_start"))
    per_item = looks.join(visits, ["user_id", "slot"]).groupBy("user_id", "session_start", "item_id").agg(*sums(), F.max("hi").alias("hi"))
    return (
        per_item.groupBy("user_id", "session_start")
        .agg(F.max("hi").alias("session_end"), *sums(), F.count("item_id").alias("items"))
        .select("user_id", "session_start", "session_end", "events", "views", "purchases", "items")
    )


def related_items(behavior: DataFrame, k: int = 10, block_items: int = 512, pairs_per_task: int = 1 << 21) -> DataFrame:
    """For each item the ``k`` items most often viewed by the same user on the same day.

    Returns ``item_id, rank, related_item_id, together``; ``together`` counts
    user-days, and ties go to the smaller related item.  The items of a very
    active user-day are split into blocks of about ``block_items``; every block
    meets all items of that day in a task of its own.  The pairs are far more
    than the views they are made from, so they are counted first and dealt to as
    many tasks as give each about ``pairs_per_task``, before and after they meet.
    """
    rows = behavior.where((F.col("behavior") == PAGE_VIEW) & F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts_s").isNotNull())
    seen = rows.select("user_id", floor_div("ts_s", DAY).alias("day"), "item_id").distinct()
    blocks = seen.groupBy("user_id", "day").agg(F.count("*").alias("n")).where("n > 1").select("user_id", "day", "n", F.expr(f"n div {block_items} + 1").alias("blocks"))
    n_pairs = blocks.agg(F.sum(F.expr("n * (n - 1) div 2"))).first()[0] or 0
    tasks = max(int(behavior.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_pairs // pairs_per_task + 1)
    placed = seen.join(blocks.drop("n"), ["user_id", "day"])
    one = placed.select("user_id", "day", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), F.col("item_id").alias("a"))
    other = placed.select("user_id", "day", F.pmod(F.xxhash64("item_id"), F.col("blocks")).alias("block"), F.col("item_id").alias("b"))
    day = ["user_id", "day", "block"]
    met = one.repartition(tasks, *day).join(other.repartition(tasks, *day), day).where("a < b").select("a", "b")
    pairs = met.repartition(tasks, "a", "b").groupBy("a", "b").agg(F.count("*").alias("together"))
    both = pairs.select(F.inline(F.array(*(F.struct(F.col(x).alias("item_id"), F.col(y).alias("related_item_id")) for x, y in ("ab", "ba")))), "together")
    return top_k(both, ["item_id"], [F.col("together").desc(), F.col("related_item_id").asc()], k).select("item_id", "rank", "related_item_id", "together")


def abandoned_carts(behavior: DataFrame) -> DataFrame:
    """Products that a shopper put in the cart and has not bought at that time or later.

    Returns ``user_id, item_id, first_cart_ts_s, last_cart_ts_s, carts`` over the
    open cart events.  Only the latest purchase of a product can close them all,
    so each cart event is compared with that one alone.
    """
    known = F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts_s").isNotNull()
    rows = behavior.where(F.col("behavior").isin(CART, PURCHASE) & known)
    carted = one_per_seq(rows.where(F.col("behavior") == CART).select("seq", "user_id", "item_id", "ts_s"))
    times = carted.groupBy("user_id", "item_id", "ts_s").agg(F.count("*").alias("carts"))
    bought = rows.where(F.col("behavior") == PURCHASE).groupBy("user_id", "item_id").agg(F.max("ts_s").alias("bought"))
    still_open = times.join(bought, ["user_id", "item_id"], "left").where("bought IS NULL OR ts_s > bought")
    return still_open.groupBy("user_id", "item_id").agg(
        F.min("ts_s").alias("first_cart_ts_s"), F.max("ts_s").alias("last_cart_ts_s"), F.sum("carts").alias("carts")
    )


def user_retention(behavior: DataFrame) -> DataFrame:
    """How many shoppers first seen on a day were active on each later day: ``cohort_day, day_no, cohort_size, active``.

    Times at or below 0 come from reset clocks and are left out.  A user is
    folded to the set of their active days, which the calendar bounds, however
    many events they have.
    """
    seen = behavior.where(F.col("user_id").isNotNull() & (F.col("ts_s") > 0))
    users = seen.groupBy("user_id").agg(F.collect_set(day_of_epoch_seconds("ts_s")).alias("days"))
    days = users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
    active = days.groupBy("cohort_day", F.date_diff("day", "cohort_day").cast("long").alias("day_no")).agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("day_no") == 0, F.col("active"))).over(Window.partitionBy("cohort_day"))
    return active.select("cohort_day", "day_no", size.alias("cohort_size"), "active")
