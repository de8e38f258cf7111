"""Delete repeated runs of lines, found by naming ever longer runs of line ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from measureqc.functions.staging import stage


def remove_repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         min_lines: int = 3, long_words: int = 50) -> DataFrame:
    """Remove every later copy of a run of ``min_lines`` or more lines, and of a shorter run that holds
    more than ``long_words`` words; the first copy, in order of document id and line, stays.

    A line's name is the first place where the line occurs. Two neighbouring names of h lines
    give the name of h + 1 lines, again the first place with that pair, so each round tells the suffixes
    of the line sequences apart to one line more, and no length is passed over. Suffixes with the same name form
    an interval whose common prefix is at least that long. Those with a name of their own are unique and
    leave the rounds. Names that differ from their own place are later copies: all of them at depth
    ``min_lines``, those of many words at each lower depth. Overlapping ones join to maximal runs.
    Words are what whitespace separates.

    Matches never cross documents. A run that overlaps its own copy (one line repeated many times)
    shrinks to its first ``min_lines - 1`` or fewer lines. Null texts stay null; rows that agree
    in id and text are one document and get the same result. Returns per row: id, text, n_lines,
    n_removed, and ``removed_runs``, an array of (first, last) line numbers from 0.
    """
    keyed = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("_text"),
                        F.split(text_col, "\n", -1).alias("lines"))
    place = F.struct("_id", "_text", "line")
    lines = (
        keyed.select("_id", "_text", F.posexplode("lines").alias("line", "content"))
        .select(place.alias("at"), F.unhex(F.sha2("content", 256)).alias("name"), F.regexp_count("content", F.lit(r"\S+")).alias("words"))
        .withColumn("line_words", F.col("words"))
    )
    named = _shared(stage(lines, "lines"), ["name"])
    copies = _later_copies(named, 1, min_lines, long_words)
    ahead = Window.partitionBy("at._id", "at._text").orderBy("at.line").rangeBetween(1, 1)
    for depth in range(2, min_lines + 1):
        pairs = named.withColumns({
            "next": F.first("name").over(ahead), "words": F.col("line_words") + F.first("words").over(ahead),
        }).where(F.col("next").isNotNull())
        named = _shared(pairs, ["name", "next"])
        copies = copies.unionByName(_later_copies(named, depth, min_lines, long_words))
    inside = Window.partitionBy("_id", "_text").orderBy("line", "last")
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    copies = (
        # A new run begins where the copies before it do not reach this line.
        copies.withColumn("begins", F.coalesce(F.col("line") > F.max("last").over(before) + 1, F.lit(True)).cast("int"))
        .withColumn("run", F.sum("begins").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("_id", "_text", "run")
        .agg(F.min("line").alias("first"), F.max("last").alias("last"))
        .groupBy("_id", "_text").agg(F.sort_array(F.collect_list(F.struct("first", "last"))).alias("runs"))
    )
    joined = keyed.alias("d").join(
        copies.alias("c"), F.col("d._id").eqNullSafe(F.col("c._id")) & (F.col("d._text") == F.col("c._text")), "left")
    # Between two removed runs lies a kept stretch; there is one more before the first and after the last.
    kept = F.expr("""flatten(transform(sequence(0, size(runs)), i -> slice(lines,
        if(i = 0, 1, runs[greatest(i - 1, 0)].last + 2),
        if(i = size(runs), size(lines), runs[least(i, size(runs) - 1)].first)
          - if(i = 0, 0, runs[greatest(i - 1, 0)].last + 1))))""")
    left = F.when(F.col("runs").isNull(), F.col("lines")).otherwise(kept)
    count = F.coalesce(F.size("lines"), F.lit(0))
    return joined.select(F.col("d._id").alias(id_col), "lines", "runs", left.alias("left")).select(
        id_col,
        F.when(F.col("lines").isNotNull(), F.array_join("left", "\n")).alias(text_col),
        F.greatest(count, F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("runs").isNull(), F.lit(0)).otherwise(count - F.size("left")).cast("long").alias("n_removed"),
        F.coalesce("runs", F.array().cast("array<struct<first:int,last:int>>")).alias("removed_runs"),
    )


def _shared(named: DataFrame, key: list[str]) -> DataFrame:
    """Places whose key occurs at two or more places, each with its key's first place as name."""
    groups = stage(
        named.groupBy(*key).agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .where(F.col("first") != F.col("last")).select(*key, "first"),
        "repeated-lines",
    )
    return stage(named.join(groups, key).select("at", F.col("first").alias("name"), "words", "line_words").distinct(), "line-names")


def _later_copies(named: DataFrame, depth: int, min_lines: int, long_words: int) -> DataFrame:
    """First and last line of each run of ``depth`` lines that is to go."""
    copies = named.where(F.col("name") != F.col("at"))
    if depth < min_lines:
        copies = copies.where(F.col("words") > long_words)
    return copies.select("at.*", (F.col("at.line") + (depth - 1)).alias("last"))
