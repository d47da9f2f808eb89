"""Where and when incidents pile up: place names, hot blocks, series, followers, record weeks.

All of them first total the incidents per text or week, so that a busy place, beat or
district reaches the shuffle as a few rows per task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import integer_value, label_from_flag, occurred_at, strip_ws
from blotter.operators.cleaning import SENTINEL
from blotter.operators.positions import with_position


def place_key(text: str | None) -> str:
    """What all spellings of a place share: its letters and digits, composed and in lower case."""
    composed = unicodedata.normalize("NFC", text or "").lower()
    return "".join(c for c in composed if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd")


def place_dictionary(raw: DataFrame) -> DataFrame:
    """Every text of a place with the agreed name of that place, the text most rows use.

    Texts without a letter or digit, and null, are one place without a name. Spark has
    no Unicode composition, so Python finds the key, once per distinct text.
    """

    @F.pandas_udf("string")
    def key(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: place_key(text if isinstance(text, str) else None))

    texts = raw.groupBy("location_description").agg(F.count(F.lit(1)).alias("n"))
    texts = texts.withColumn("place", key("location_description"))
    places = texts.groupBy("place").agg(
        F.min(F.struct(-F.col("n"), "location_description")).alias("most"), F.sum("n").alias("place_rows")
    )
    name = F.when(F.col("place") != "", F.col("most.location_description"))
    return texts.join(places, "place").select("location_description", name.alias("place_name"), "n", "place_rows")


def placed_incidents(rows: DataFrame, *columns: str) -> DataFrame:
    """Beat, category and time of incidents that have all three."""
    found = rows.select(
        strip_ws("beat").alias("beat"), F.lower(strip_ws("primary_type")).alias("category"), occurred_at("date_raw").alias("at"), *columns
    )
    return found.where("beat <> '' AND category <> '' AND at IS NOT NULL")


def join_runs(totals: DataFrame, keys: list[str], order: str, gap: str) -> DataFrame:
    """Join totals (``first_at``, ``last_at``, ``incidents``) that start within ``gap`` of the end of the one before.

    Other columns but ``order`` are summed.
    """
    in_order = Window.partitionBy(*keys).orderBy(order)
    apart = F.col("first_at") > F.lag("last_at").over(in_order) + F.expr(f"INTERVAL {gap}")
    runs = totals.withColumn("new_run", F.coalesce(apart, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("new_run").over(in_order))
    sums = [c for c in totals.columns if c not in (*keys, order, "first_at", "last_at")]
    joined = runs.groupBy(*keys, "run").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), *(F.sum(c).alias(c) for c in sums))
    return joined.where("incidents > 1").drop("run")


def incident_series(current: DataFrame, days: int = 7) -> DataFrame:
    """Runs of two or more incidents of one beat and category, each within ``days`` of the last.

    Incidents of one calendar week are always in the same run, so they are totalled
    first; runs are then found over the weeks of each beat and category. ``days`` must
    therefore be at least 7.
    """
    if days < 7:
        raise ValueError("incidents of one week are taken together, so days must be at least 7")
    found = placed_incidents(current, label_from_flag("arrest").alias("label"))
    weeks = found.groupBy("beat", "category", F.next_day(F.to_date("at"), "Mon").alias("week")).agg(
        F.min("at").alias("first_at"),
        F.max("at").alias("last_at"),
        F.count(F.lit(1)).alias("incidents"),
        F.sum("label").alias("arrests"),
    )
    return join_runs(weeks, ["beat", "category"], "week", f"{days} DAYS")


def beat_bursts(landed: DataFrame, hours: int = 24, late_days: int = 30) -> DataFrame:
    """Runs of two or more incidents of one beat, each within ``hours`` of the last, and late incidents.

    ``landed`` has one row per incident. Incidents that landed over ``late_days`` after they
    occurred belong to no burst; one row of kind ``late`` sums them up per beat. Incidents of
    one day are totalled first, so ``hours`` must be at least 24.
    """
    if hours < 24:
        raise ValueError("incidents of one day are taken together, so hours must be at least 24")
    found = landed.select(strip_ws("beat").alias("beat"), occurred_at("date_raw").alias("at"), "ingested_at").where("beat <> '' AND at IS NOT NULL")
    totals = [F.min("at").alias("first_at"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("incidents")]
    is_late = F.col("ingested_at") > F.col("at") + F.expr(f"INTERVAL {late_days * 24} HOURS")
    late = found.where(is_late).groupBy("beat").agg(*totals)
    days = found.where(~is_late).groupBy("beat", F.to_date("at").alias("day")).agg(*totals)
    bursts = join_runs(days, ["beat"], "day", f"{hours} HOURS")
    columns = ["first_at", "last_at", "incidents"]
    return bursts.select("beat", F.lit("burst").alias("kind"), *columns).union(late.select("beat", F.lit("late"), *columns))


def category_followups(current: DataFrame, hours: int = 2) -> DataFrame:
    """How often an incident of one category is followed by one of another in the same beat.

    The next incident starts later, by at most ``hours``. ``pairs`` counts pairs of incidents,
    ``followed`` the incidents of the first category that have such a follower, and ``share``
    is their part of all its incidents. Incidents meet by beat and time slot, so a busy beat is
    spread over many tasks. An incident soon after the start of a slot is also in the slot
    before, so that all followers of an incident are in its own slot.
    """
    reach = hours * 3600

    def slot_of(at: Column) -> Column:
        # Longer slots need fewer copies, but compare more incidents that are too far apart.
        return F.floor(at / (4 * reach))

    second = F.expr("timestampdiff(SECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', at)")
    found = placed_incidents(current).groupBy("beat", "category", second.alias("at")).agg(F.count(F.lit(1)).alias("n"))
    # The join below needs this filter. Here it also holds for the totals, which then use the same shuffled rows.
    found = found.where("at IS NOT NULL")
    own, before = slot_of(F.col("at")), slot_of(F.col("at") - reach)
    slots = found.withColumn("slot", F.explode(F.array(own, F.when(before < own, before)))).repartition("beat", "slot")

    # Both sides of the join use the same shuffled rows. An incident is followed by a category once,
    # at the first follower: the one before that in its category is no follower.
    in_category = Window.partitionBy("beat", "slot", "category").orderBy("at")
    later = slots.withColumn("previous_at", F.lag("at").over(in_category))
    pairs = slots.alias("a").join(later.alias("b"), F.expr("a.beat = b.beat AND a.slot = b.slot"))
    gap = F.col("b.at") - F.col("a.at")
    pairs = pairs.where((gap > 0) & (gap <= reach) & (F.col("a.slot") == slot_of(F.least("a.at", "b.at"))))
    followers = pairs.groupBy(F.col("a.category").alias("first_category"), F.col("b.category").alias("next_category")).agg(
        F.sum(F.col("a.n") * F.col("b.n")).alias("pairs"),
        F.sum(F.when(F.coalesce(F.col("previous_at") <= F.col("a.at"), F.lit(True)), F.col("a.n"))).alias("followed"),
    )
    totals = found.groupBy(F.col("category").alias("first_category")).agg(F.sum("n").alias("total"))
    share = (F.col("followed") / F.col("total")).alias("share")
    return followers.join(totals, "first_category").select("first_category", "next_category", "pairs", "followed", share)


def hot_blocks(current: DataFrame) -> DataFrame:
    """The fewest blocks that together hold half of all incidents, and in how many years each was struck.

    Blocks with the same number of incidents are totalled first, so the running share needs
    no task that sees every block.
    """
    found = current.select(strip_ws("block").alias("block"), integer_value("year").alias("year")).where("block <> ''")
    blocks = found.groupBy("block", "year").agg(F.count(F.lit(1)).alias("n"))
    blocks = blocks.groupBy("block").agg(F.sum("n").alias("incidents"), F.count("year").alias("years"))
    ranked = with_position(blocks.withColumn("fewer", -F.col("incidents")), "fewer", "block")

    before = Window.orderBy("fewer").rowsBetween(Window.unboundedPreceding, -1)
    levels = ranked.groupBy("fewer").agg(F.count(F.lit(1)).alias("blocks"), F.min("position").alias("first"), F.sum("incidents").alias("sum"))
    levels = levels.select("fewer", "first", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("above"), F.sum("sum").over(Window.partitionBy()).alias("total"))
    running = F.col("above") + F.col("incidents") * (F.col("position") - F.col("first") + 1)
    shares = ranked.join(levels, "fewer").withColumn("running", running)
    hot = shares.where(2 * (F.col("running") - F.col("incidents")) < F.col("total"))
    return hot.select((F.col("position") + 1).alias("rank"), "block", "incidents", (F.col("running") / F.col("total")).alias("running_share"), "years")


def district_record_weeks(current: DataFrame, weeks: int = 52) -> DataFrame:
    """Weeks in which a district has more incidents than in each of the ``weeks`` before.

    Weeks run from Monday to Sunday. A week counts once the district's first week with
    incidents lies at least ``weeks`` back.
    """
    day = F.to_date(occurred_at("date_raw"))
    counts = (
        current.select(
            F.coalesce(integer_value("district"), F.lit(SENTINEL)).alias("district"),
            F.date_sub(F.next_day(day, "Mon"), 7).alias("week_start"),
        )
        .where(F.col("week_start").isNotNull())
        .groupBy("district", "week_start")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_day = Window.partitionBy("district").orderBy(F.unix_date("week_start"))
    before = by_day.rangeBetween(-7 * weeks, -7)
    first = F.min("week_start").over(by_day.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (
        counts.withColumn("previous_high", F.coalesce(F.max("n").over(before), F.lit(0)).cast("bigint"))
        .withColumn("first_week", first)
        .where((F.col("n") > F.col("previous_high")) & (F.datediff("week_start", "first_week") >= 7 * weeks))
        .select("district", "week_start", "n", "previous_high")
    )
