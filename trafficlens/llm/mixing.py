"""Mixing sources to target weights that change in the course of training.

A curriculum gives each source a weight for every moment of training, from 0 (its
start) to 1 (its end). The weight's integral over all moments sets how many words
the source gives in all; as far as the integral has grown at some moment is how
much of them is due by then. Documents follow each other in a fixed random order,
so each has its place in its source's demand, and the moment at which demand
reaches that place is the document's position in training. Sorted by position,
the sources blend as the curriculum says.

Everything is a grouped sum, a window over a slice of a source, or an expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.session import shared_work_dir

#: A source gives its documents at most so many times.
MOST_REPEATS = 3
#: About so many documents are put in order together.
SLICE_DOCUMENTS = 50_000

_WORD = r"[^\x20\x09-\x0D]+"
_SCHEDULE = "array<struct<time:double,weight:double>>"
# A schedule's stretches between its points: start, weight there, slope, and the integral before.
_STRETCHES = """
transform(sequence(1, size(schedule) - 1), i -> named_struct(
    'time', schedule[i - 1].time,
    'weight', schedule[i - 1].weight,
    'slope', coalesce(try_divide(schedule[i].weight - schedule[i - 1].weight, schedule[i].time - schedule[i - 1].time), 0D),
    'before', aggregate(sequence(1, i), 0D, (sum, j) -> sum + if(j = i, 0D,
        (schedule[j].time - schedule[j - 1].time) * (schedule[j].weight + schedule[j - 1].weight) / 2))))
"""
_INTEGRAL = """
aggregate(sequence(1, size(schedule) - 1), 0D, (sum, j) -> sum +
    (schedule[j].time - schedule[j - 1].time) * (schedule[j].weight + schedule[j - 1].weight) / 2)
"""


def count_words(text: Column) -> Column:
    """Number of words between spaces and the control characters 9 to 13; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD)), F.lit(0)).cast("long")


def ranked_curriculum(sources: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in code-point order, null last.

    Light sources fade out, those of weight 2 are even, and heavy ones fade in.
    There is one row for each source, so one window ranks them.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.pmod(rank, F.lit(3)) + 1
    turn = (weight - 2) * 0.5
    point = lambda time, factor: F.struct(F.lit(time).alias("time"), (weight * factor).cast("double").alias("weight"))
    return sources.select("source", F.array(point(0.0, 1 - turn), point(1.0, 1 + turn)).cast(_SCHEDULE).alias("schedule"))


def source_targets(sizes: DataFrame, curriculum: DataFrame, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sizes`` (source, source_size) with each source's ``target`` in words and its schedule's stretches.

    The targets are in proportion to the schedules' integrals and share the sum
    of all sizes. None exceeds ``most_repeats`` times its source's size: what is
    over goes to the others by weight. With sources ordered by how soon they
    reach their bound, the level of the others is the largest that is left when
    those before have taken theirs. Sources without a schedule get nothing.
    """
    weighted = sizes.join(curriculum.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named")), "left")
    weight = F.coalesce(F.when(F.size("schedule") > 1, F.expr(_INTEGRAL)), F.lit(0.0))
    weighted = weighted.select("source", "source_size", weight.alias("weight"), F.expr(_STRETCHES).alias("stretches"))
    bound = (F.col("source_size") * most_repeats).cast("double")
    taking = F.col("weight") > 0
    soonest = Window.orderBy(F.try_divide(bound, F.col("weight")).asc_nulls_last(), F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    bounds_before = F.coalesce(F.sum(F.when(taking, bound)).over(soonest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_left = F.sum("weight").over(soonest.rowsBetween(0, Window.unboundedFollowing))
    level = F.try_divide(F.sum("source_size").over(whole) - bounds_before, weights_left)
    levelled = weighted.withColumn("level", F.when(taking, level)).withColumn("level", F.max("level").over(whole))
    target = F.when(taking, F.least(bound, F.col("weight") * F.col("level"))).otherwise(0.0)
    return levelled.select("source", "source_size", "weight", "stretches", target.alias("target"))


def _moment(demand: Column) -> Column:
    """When the integral of a source's schedule reaches ``demand``."""
    stretch = F.element_at(F.filter("stretches", lambda s: s["before"] <= demand), -1)
    rest, weight = demand - stretch["before"], stretch["weight"]
    root = F.sqrt(F.greatest(weight * weight + 2 * stretch["slope"] * rest, F.lit(0.0)))
    return F.least(stretch["time"] + F.coalesce(F.try_divide(2 * rest, weight + root), F.lit(0.0)), F.lit(1.0))


def place_documents(docs: DataFrame, curriculum: DataFrame | None = None, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """When and how often each row of ``docs`` (doc_id, text, source) is trained on, sorted by its first position.

    ``curriculum`` has a ``schedule`` for each ``source``: points (time, weight)
    from time 0 to 1, between which the weight runs straight. Without one,
    :func:`ranked_curriculum` is used. ``uses`` lists the moments at which the
    document comes up and how many of its words are taken then, ``taken`` is
    their sum. A source starts again when all its documents have come up, and
    its last document is cut where the target is reached.

    Null and empty texts have no words and no use. Rows without source are a
    source of their own. Repeated rows are placed one by one. The same rows
    always get the same places, however they are partitioned.
    """
    shared_work_dir(docs.sparkSession)
    text_hash = F.xxhash64(F.coalesce("text", F.lit("")))
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size"), text_hash.alias("text_hash")).checkpoint()
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, ranked_curriculum(sizes) if curriculum is None else curriculum, most_repeats)

    # A source's order is that of a hash. Slices of it are ordered apart, each starting where those before end.
    slices = -(-sized.count() // SLICE_DOCUMENTS) or 1
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "text_hash"), 33)
    placed = sized.withColumn("place", place).withColumn("slice", F.shiftright(F.col("place") * slices, 31))
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size")).select(
        "source", "slice", F.coalesce(before, F.lit(0)).alias("slice_start"))
    starts = starts.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    in_slice = Window.partitionBy("source", "slice").orderBy("place", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("before", F.coalesce(F.sum("size").over(in_slice), F.lit(0)))
    starts = starts.withColumnsRenamed({"source": "named", "slice": "named_slice"})
    same = placed["source"].eqNullSafe(starts["named"]) & (placed["slice"] == starts["named_slice"])
    start = F.col("slice_start") + F.col("before")

    due = F.round("target").cast("long")
    begins = lambda turn: turn * F.col("source_size") + start
    turns = F.filter(F.sequence(F.lit(0), F.lit(most_repeats - 1)), lambda turn: (F.col("size") > 0) & (begins(turn) < due))
    use = lambda turn: F.struct(
        _moment(begins(turn) / F.col("target") * F.col("weight")).alias("position"),
        F.least("size", due - begins(turn)).alias("words"))
    found = placed.join(starts, same).withColumn("uses", F.transform(turns, use))
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda sum_, one: sum_ + one["words"])
    first = F.try_element_at("uses", F.lit(1))["position"]
    return found.select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"), first.alias("position"), "uses", "text_hash",
    ).orderBy(F.col("position").asc_nulls_last(), "doc_id")


def training_texts(docs: DataFrame, curriculum: DataFrame | None = None, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """The mixed corpus (position, doc_id, text), in training order.

    Texts are whole but for the last one of each source, which ends where the
    source's target is reached; its words are then joined by one space.
    """
    placed = place_documents(docs, curriculum, most_repeats).select(
        F.col("doc_id").alias("id"), "size", F.col("text_hash").alias("hash"), F.inline("uses"))
    text_hash = F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    texts = docs.select("doc_id", "text", text_hash).dropDuplicates(["doc_id", "text_hash"])
    same = texts["doc_id"].eqNullSafe(placed["id"]) & (texts["text_hash"] == placed["hash"])
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(_WORD), F.lit(0)), F.lit(1), F.col("words").cast("int")), " ")
    text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("text"))
    return placed.join(texts, same).select("position", "doc_id", text.alias("text")).orderBy("position", "doc_id")


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Places of the whole ``documents`` table in training."""
    return place_documents(spark.read.parquet(f"{folder}/documents.parquet"))
