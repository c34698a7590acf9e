"""Mix sources to target weights along a time-varying curriculum, in DataFrame functions only.

Each source has a weight that moves linearly from a first to a last value while training runs from
0 to 1. Its integral is the source's share of all words. Within a source the documents are laid end
to end in a fixed pseudo-random order, as often as the source is repeated; the word at a given place
is due when the source's cumulative demand reaches it, so inverting that demand gives each document
its training position, and sorting by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_lake.llm.tables import stored

# (weight at the start, weight at the end) of the sources in order of their names, repeating. The
# means are 5, 2 and 1: heavy sources fade out slowly while light ones gain.
CURRICULUM = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
MAX_REPEATS = 3
ROWS_PER_SLICE = 50_000


def word_count(text: str) -> Column:
    """Number of runs of characters other than space and U+0009 to U+000D; 0 for NULL."""
    spaced = F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", "     ")
    return F.size(F.filter(F.split(spaced, " "), lambda w: w != "")).cast("long")


def source_targets(sources: DataFrame, curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size`` rows with ``w_start, w_end, target`` added.

    Targets share out the total size by mean weight. A source stops at ``max_repeats`` times its
    size and the others take the excess by weight until none is above: with the sources ordered by
    limit per weight, those before some point are full and the rest get one common level per weight.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda i: F.element_at(F.array(*(F.lit(float(w[i])) for w in curriculum)),
                                  (rank % len(curriculum) + 1).cast("int"))
    weighted = sources.select("*", pick(0).alias("w_start"), pick(1).alias("w_end"))
    weighted = (weighted.withColumn("weight", (F.col("w_start") + F.col("w_end")) / 2)
                .withColumn("most", F.col("source_size").cast("double") * max_repeats))
    full_first = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = (full_first.rowsBetween(Window.unboundedPreceding, -1),
                     full_first.rowsBetween(0, Window.unboundedFollowing))
    level = ((F.sum("source_size").over(Window.partitionBy())
              - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    levelled = weighted.withColumn("level", level)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(
        Window.partitionBy())
    target = F.least("most", F.coalesce(open_level * F.col("weight"), F.col("most")))
    return levelled.select("source", "source_size", "w_start", "w_end", target.alias("target"))


def due_at(fraction: Column, w_start: Column, w_end: Column) -> Column:
    """When a source whose weight moves linearly has handed out ``fraction`` of its share.

    Solves ``w_start t + (w_end - w_start) t^2 / 2 = fraction (w_start + w_end) / 2`` for t, in the
    form that also holds for a constant weight.
    """
    demand = fraction * (w_start + w_end) / 2
    root = F.sqrt(F.greatest(F.lit(0.0), w_start * w_start + 2 * (w_end - w_start) * demand))
    return F.when(demand <= 0, 0.0).otherwise(F.least(F.lit(1.0), 2 * demand / (w_start + root)))


def mix(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
        curriculum=CURRICULUM, max_repeats: int = MAX_REPEATS, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Each document's part in the mix, in training order of its first reading.

    Columns: ``id, source, size, source_size, target, taken, positions``. ``taken`` counts the words
    read over all passes; ``positions`` has one training position in [0, 1] per pass. The document
    in which a source's target falls is read up to the target, so the words taken per source equal
    the target, rounded to a word. Documents without words take no part and have no position; they
    come first. A NULL source is a source of its own, and repeated rows count as separate documents.
    """
    spread = F.xxhash64(F.col(key).cast("string"), F.lit("mix"))
    sized = stored(docs.select(F.col(key).alias("id"), F.col(source).alias("source"),
                               word_count(text).alias("size"), spread.alias("place")), "document-sizes")
    totals = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                                   curriculum, max_repeats), "source-targets")
    # Running totals in two steps, so that a source of any size is spread over many tasks: documents
    # fall into slices by the leading bits of their place, and only the slices' sums are accumulated
    # across a source.
    n_slices = max(64, sized.count() // rows_per_slice)
    slices = F.floor((F.col("place").cast("double") / 2.0 ** 64 + 0.5) * n_slices).cast("long")
    sized = sized.withColumn("slice", slices)
    sums = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(F.col("source").alias("of_source"), F.col("slice").alias("of_slice"),
                          F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    within = (Window.partitionBy("source", "slice").orderBy("place", "id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    laid = (sized.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
            .withColumn("start", F.col("offset") + F.col("inside"))
            .drop("of_source", "of_slice", "slice", "offset", "inside", "place"))
    targets = totals.withColumnRenamed("source", "of_source")
    laid = laid.join(targets, F.col("source").eqNullSafe(F.col("of_source"))).drop("of_source")
    whole = F.round("target").cast("long")
    starts = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)),
                         lambda i: F.col("start") + i * F.col("source_size"))
    read = F.filter(starts, lambda s: (s < whole) & (F.col("size") > 0))
    taken = F.aggregate(read, F.lit(0).cast("long"), lambda n, s: n + F.least(F.col("size"), whole - s))
    positions = F.transform(read, lambda s: due_at(s / F.col("target"), F.col("w_start"), F.col("w_end")))
    return (laid.select("id", "source", "size", "source_size", "target", taken.alias("taken"),
                        positions.alias("positions"))
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_first(), "id"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                    **settings) -> DataFrame:
    """The documents in training order, once per pass, with the input's columns.

    Documents that the mix does not reach are left out. Rows that repeat a key and source are all
    read at the positions of one of them.
    """
    parts = (mix(docs, key, text, source, **settings).filter("taken > 0")
             .groupBy(F.col("id").alias("part_id"), F.col("source").alias("part_source"))
             .agg(F.min("positions").alias("positions")))
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("id"), F.col(source).alias("source"))
    return (rows.join(parts, F.col("id").eqNullSafe(F.col("part_id")) & F.col("source").eqNullSafe(F.col("part_source")))
            .select("row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))
