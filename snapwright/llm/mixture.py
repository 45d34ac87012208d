"""Mix sources to target token counts by entropy balancing.

Each document gets a rate: how often the mix takes it. Of all rates that give
a source its target, the ones chosen stay closest to 1 in entropy; they are an
exponential tilt of document size, up to a highest rate. The tilt of each
source solves a convex dual with one unknown, by Newton steps over a table of
document sizes. The rates are then rounded to whole copies along the order of sizes, so
that a source misses its target by no more than about one long document.

Everything here is DataFrame operations.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapwright.session import run_dir

#: Parts that documents of one source and size are dealt into, so that no part is a large share of all.
_PARTS = 32
#: Rates are rounded to whole parts of this, so that sums are exact and reruns agree.
_UNIT = 1_000_000
_STEPS = 80


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table (source, source_size) with one row per source.

    Sources in code-point order, null last, take the weights in turn and divide
    ``share`` times all sizes by weight. No target exceeds ``most`` times its source's size; what is cut
    off goes to the others by weight.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * most
    # The common level of target per weight is the highest that results when the sources that fill up first are set aside.
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = by_room.rowsBetween(Window.unboundedPreceding, -1), by_room.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * share
    level = (total - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(rest)
    levels = sources.select("*", weight.alias("weight"), cap.alias("cap")).withColumn("level", level)
    target = F.least("cap", F.col("weight") * F.max("level").over(Window.partitionBy()))
    return levels.select(*sources.columns, target.alias("target"))


def _solve(sizes: DataFrame, sources: DataFrame, most: int) -> DataFrame:
    """(key, mean, tilt) of each source: a document's rate is exp(tilt * size / mean), at most ``most``.

    ``sizes`` holds (key, size, n) with sizes over 0. The words taken rise with the tilt, so every Newton
    step narrows a bracket; a step that leaves the bracket gives way to its middle.
    """
    spark = sizes.sparkSession
    shape = sizes.groupBy("key").agg(F.sum("n").alias("docs"), F.min("size").alias("least"))
    ratio = F.col("target") / F.col("source_size")
    state = (
        sources.join(shape, "key")
        .withColumn("mean", F.col("source_size") / F.col("docs"))
        .withColumn("goal", F.col("docs") * ratio)
        .withColumn("low", -F.col("docs") / F.col("goal"))
        .withColumn("high", math.log(most) * F.col("mean") / F.col("least"))
        .withColumn("tilt", F.when(ratio >= most * (1 - 1e-12), F.col("high")).otherwise(F.greatest("low", F.log(ratio))))
        .select("key", "mean", "goal", "low", "high", "tilt")
    )
    x = F.col("size") / F.col("mean")
    rate = F.exp(F.col("tilt") * x)
    for _ in range(_STEPS):
        taken = sizes.join(state, "key").groupBy(*state.columns).agg(
            F.sum(F.col("n") * x * F.least(rate, F.lit(float(most)))).alias("taken"),
            F.sum(F.when(rate < most, F.col("n") * x * x * rate).otherwise(0.0)).alias("slope"),
        )
        below = F.col("taken") < F.col("goal")
        taken = taken.withColumn("low", F.when(below, F.col("tilt")).otherwise(F.col("low")))
        taken = taken.withColumn("high", F.when(below, F.col("high")).otherwise(F.col("tilt")))
        # A Newton step on the logarithm of the words taken, which is nearly a straight line.
        step = F.col("tilt") + F.try_divide(F.log(F.col("goal") / F.col("taken")) * F.col("taken"), F.col("slope"))
        inside = (step > F.col("low")) & (step < F.col("high"))
        off = F.abs(F.col("taken") / F.col("goal") - 1)
        middle = (F.col("low") + F.col("high")) / 2
        moved = F.when(off < 1e-10, F.col("tilt")).when(inside, step).otherwise(middle)
        folder = run_dir(spark, "mixture-tilts")
        taken.select("key", "mean", "goal", "low", "high", moved.alias("tilt"), off.alias("off")).write.parquet(folder)
        state = spark.read.parquet(folder)
        if not (state.agg(F.max("off")).first()[0] or 0) > 1e-10:
            break
        state = state.drop("off")
    return state.select("key", "mean", "tilt")


def mix(documents: DataFrame, most: int = 2, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), id_column: str = "doc_id") -> DataFrame:
    """How many copies of each document the mix takes.

    ``documents`` has the id column (unique, not null), ``source`` and ``text``. Returns
    one row per document: id, size (words), source_size, target (of its source) and copies, 0 to ``most``.
    Null is a source of its own; null and empty texts have size 0. Two runs give the same copies.
    """
    spark = documents.sparkSession
    folder = run_dir(spark, "mixture-sizes")
    # An own key for null, so that joins and groups treat it like any source.
    key = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    part = F.pmod(F.xxhash64(id_column), F.lit(_PARTS))
    documents.select(id_column, "source", key.alias("key"), word_count(F.col("text")).alias("size"), part.alias("part")).write.parquet(folder)
    rows = spark.read.parquet(folder)
    cells_at = run_dir(spark, "mixture-cells")
    rows.groupBy("source", "key", "size", "part").agg(F.count("*").alias("n")).write.parquet(cells_at)
    cells = spark.read.parquet(cells_at)
    totals = cells.groupBy("source", "key").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"))
    targets = source_targets(totals, weights, share, most)
    tilts = _solve(cells.where("size > 0").groupBy("key", "size").agg(F.sum("n").alias("n")), targets, most)

    units = F.round(F.least(F.exp(F.col("tilt") * F.col("size") / F.col("mean")), F.lit(float(most))) * _UNIT).cast("long")
    rated = cells.join(targets.drop("source"), "key").join(tilts, "key", "left").withColumn("units", F.coalesce(units, F.lit(0)))
    # Copies of a cell: what the running sum of rates, in order of size, gains there in whole numbers.
    so_far = F.sum(F.col("n") * F.col("units")).over(Window.partitionBy("key").orderBy("size", "part"))
    whole = lambda units: F.floor((units + _UNIT // 2) / _UNIT)
    rated = rated.withColumn("cell_copies", whole(so_far) - whole(so_far - F.col("n") * F.col("units")))
    rated = rated.withColumn("each", F.floor(F.col("units") / _UNIT)).withColumn("more", F.col("cell_copies") - F.col("n") * F.col("each"))

    turn = F.row_number().over(Window.partitionBy("key", "size", "part").orderBy(F.xxhash64(id_column, F.lit(1)), id_column))
    dealt = rows.drop("source").join(rated.select("key", "size", "part", "source_size", "target", "each", "more"), ["key", "size", "part"])
    copies = F.col("each") + (turn <= F.col("more")).cast("long")
    return dealt.select(id_column, "size", "source_size", "target", copies.alias("copies"))


def mixed(documents: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken; ``copy`` numbers the repeats from 1."""
    copies = mix(documents).where("copies > 0").select("doc_id", F.sequence(F.lit(1), F.col("copies").cast("int")).alias("copies"))
    return documents.join(copies, "doc_id").select(*documents.columns, F.explode("copies").alias("copy"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 5, 2, 1 and 150% of all words takes from each document."""
    mixed = mix(spark.read.parquet(f"{folder}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
