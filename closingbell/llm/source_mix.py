"""Mix sources to target weights by Pareto order sampling.

Every document of a source is expected in the mix a number of times that
brings the source to its target. The whole part of that number is certain. For
the rest, documents are ranked by the odds of a random number divided by their
inclusion odds, and the front of the ranking is taken up to the size that is
still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.llm.rows import word_count
from closingbell.tables import ensure_checkpoint_dir, shared_work_dir

SEED = 1103
#: Rank positions are first summed per source in steps of this width, so no task ranks a whole source.
STEPS_PER_UNIT = 4096
#: Plans of up to this many sources are broadcast; a row takes some 100 bytes.
BROADCAST_SOURCES = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """The words each source should give: ``source``, ``source_size``, ``weighted_size`` and ``target``.

    Sources in code point order, null last, get the ``weights`` in turn and
    share the size of all documents by them. A target stops at ``most`` times
    its source's size, and the excess is shared among the others by weight.
    """
    by_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("weight")).alias("weighted_size")
    )
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    share = F.element_at(F.array(*map(F.lit, map(float, weights))), place.cast("int") + 1)
    ranked = by_source.withColumn("share", share).withColumn("ceiling", F.col("source_size") * F.lit(float(most)))
    # Sources reach their ceiling in this order as the size per unit of weight rises.
    order = Window.orderBy(F.col("ceiling") / F.col("share"), F.col("source").asc_nulls_last())
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    full = F.coalesce(F.sum("ceiling").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("share").over(order.rowsBetween(0, Window.unboundedFollowing))
    levels = ranked.withColumn("level", (F.sum("source_size").over(everything) - full) / rest)
    per_share = F.max("level").over(everything)
    target = F.least("ceiling", F.col("share") * per_share)
    return levels.select("source", "source_size", "weighted_size", target.alias("target"))


def _with_plan(docs: DataFrame, plan: DataFrame, few_sources: bool) -> DataFrame:
    """Add the plan's columns, one row per source, to the rows of the same source; null matches null.

    With ``few_sources`` the plan goes to the documents, so a source that holds
    much of the table is not gathered in one task.
    """
    plan = plan.withColumnRenamed("source", "plan_source")
    plan = F.broadcast(plan) if few_sources else plan
    return docs.join(plan, docs["source"].eqNullSafe(plan["plan_source"])).drop("plan_source")


def _ranked(docs: DataFrame, targets: DataFrame, most: int, few_sources: bool) -> DataFrame:
    """Add each document's certain ``copies``, its ``position`` in its source's ranking and the ``step`` of that."""
    expected = F.coalesce(F.col("target") * F.col("weight") / F.col("weighted_size"), F.lit(0.0))
    chance = F.least(F.lit(1 - 1e-12), F.greatest(F.lit(1e-12), F.col("expected") - F.col("copies")))
    # A null adds nothing to the hash, so rows with an id draw by that and their size alone.
    own = F.when(F.col("id").isNull(), F.col("row"))
    draw = (F.xxhash64(F.lit(SEED), "id", "size", own).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    odds = F.log(draw / (1 - draw)) - F.log(chance / (1 - chance))
    return (
        _with_plan(docs, targets, few_sources)
        .withColumn("expected", F.least(expected, F.lit(float(most))))
        .withColumn("copies", F.floor("expected"))
        .withColumn("position", F.struct(odds.alias("odds"), "id", "size", "row"))
        .withColumn("step", F.floor(F.col("position.odds") * STEPS_PER_UNIT))
    )


def mixing_plan(sizes: DataFrame, targets: DataFrame, most: int, few_sources: bool) -> DataFrame:
    """One row per source: its target, and the place in its ranking where the sample ends.

    ``sizes`` has ``row``, ``id``, ``source``, ``size`` and ``weight``. ``last_step``
    and ``last_position`` are where the next document would pass the target;
    ``filler`` is the one document behind them that fits the remaining gap best.
    """
    ranked = _ranked(sizes, targets, most, few_sources)
    missing = ranked.groupBy("source").agg(
        (F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")
    )
    open_docs = ranked.where(F.col("copies") < most)
    upto = Window.partitionBy("source").orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    steps = open_docs.groupBy("source", "step").agg(F.sum("size").alias("step_size"))
    ends = (
        _with_plan(steps.withColumn("upto", F.sum("step_size").over(upto)), missing, few_sources)
        .where("upto > missing")
        .groupBy("source")
        .agg(
            F.min("step").alias("last_step"),
            F.min_by(F.col("missing") - F.col("upto") + F.col("step_size"), "step").alias("room"),
        )
    )
    open_docs = _with_plan(open_docs, ends, few_sources)
    running = Window.partitionBy("source").orderBy("position")
    fitting = (
        open_docs.where("step = last_step")
        .withColumn("running", F.sum("size").over(running))
        .where("running <= room")
        .groupBy("source")
        .agg(F.max("position").alias("last_position"), F.max("running").alias("used"))
    )
    ends = ends.join(fitting.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "last_step", "last_position", (F.col("room") - F.coalesce("used", F.lit(0))).alias("gap")
    )
    behind = _with_plan(open_docs.drop("last_step", "room"), ends, few_sources).where(
        "step > last_step or step = last_step and (last_position is null or position > last_position)"
    )
    miss = F.abs(F.col("size") - F.col("gap"))
    filler = (
        behind.where(miss < F.col("gap"))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), "position")).alias("best"))
        .select(F.col("source").alias("s"), F.col("best.position").alias("filler"))
    )
    ends = ends.join(filler, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "gap")
    return targets.join(
        ends.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left"
    ).drop("s")


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    most: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weight_col: str | None = None,
) -> DataFrame:
    """Decide how many copies of each document a mix of sources takes.

    Returns one row per input row: ``doc``, a struct of the row's own columns
    (so no name can clash), ``size`` (words), ``source_size``, ``target`` and
    ``copies`` (0 to ``most``). Over a source, copies times size add up to its
    target as nearly as one added document allows. ``weight_col`` names a
    column of positive numbers that makes some documents of a source likelier
    than others; without it they are equally likely, and chances differ
    between sources only.

    The random numbers are hashes of id and size, so reruns agree. Rows without
    an id, or with a repeated one, are told apart by a number that is stored
    with them. A null or empty text has size 0 and its copies cost nothing. Null
    sources form a source of their own. An empty table gives no rows.

    The documents are stored once, numbered. Only ids and sizes are ranked, and
    what goes back to the documents is one row per source, so texts are never
    shuffled and no source is hot.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    weight = F.col(weight_col).cast("double") if weight_col else F.lit(1.0)
    wrapped = docs.select(
        F.struct("*").alias("doc"),
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        weight.alias("weight"),
        F.monotonically_increasing_id().alias("row"),
    )
    folder = shared_work_dir(docs.sparkSession, "numbered-documents")
    wrapped.write.parquet(folder)
    wrapped = docs.sparkSession.read.parquet(folder)
    sizes = wrapped.drop("doc").checkpoint()
    targets = source_targets(sizes, weights, most).checkpoint()
    few_sources = targets.count() <= BROADCAST_SOURCES
    plan = mixing_plan(sizes, targets, most, few_sources).checkpoint()
    drawn = F.expr(
        "last_step is null or step < last_step or position <=> filler"
        " or step = last_step and last_position is not null and position <= last_position"
    )
    copies = F.col("copies") + F.when((F.col("copies") < most) & drawn, 1).otherwise(0)
    return _ranked(wrapped, plan, most, few_sources).select(
        "doc", "size", "source_size", "target", copies.cast("int").alias("copies")
    )
