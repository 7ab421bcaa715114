"""Removal of repeated runs of lines, found with a suffix array.

The corpus is a set of sequences of line ids. Prefix doubling sorts the suffixes
that start at each line: after a step of h lines, the rank of a suffix orders it by
its first 2h lines, and suffixes of equal rank are an interval of the suffix array
whose common prefix is that long. A suffix whose prefix occurs once leaves, so the
work follows the repeated text.

A repeated run is deleted if it has enough characters. For every line the shortest
stretch of that size which begins there, and the one which ends there, is looked up in
the array; a longer maximal run is a chain of such stretches, so deleting their later
copies deletes those of the whole run. Doubling stops at the longest stretch.

Everything is DataFrame functions; ranks come from a distributed sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Characters that a repeated run must have to be deleted; shorter ones are chance or layout.
MIN_CHARS = 40


def rank_repeated(df: DataFrame, keys: list[str]) -> DataFrame:
    """The values of `keys` that occur more than once, with `rank` in their order.

    After the range sort the generated ids grow with the order. They are written
    down, as another run of the sort might number them otherwise.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    return repeated.orderBy(*keys).withColumn("rank", F.monotonically_increasing_id()).checkpoint()


def _lines(docs: DataFrame) -> DataFrame:
    """Visible lines: text_id, at (place among the visible lines), line, three-part id with chars."""
    line = lambda x, i: F.struct(
        i.alias("line"), F.xxhash64(x).alias("id"), F.hash(x).alias("id2"), F.char_length(x).alias("chars"),
        x.rlike(r"\S").alias("visible"),
    )
    visible = F.filter(F.transform(F.split("text", "\n"), line), lambda x: x["visible"])
    text_id = F.struct("doc_id", F.xxhash64("text").alias("version")).alias("text_id")
    return docs.select(text_id, F.posexplode(visible).alias("at", "l")).select(
        "text_id", "at", "l.line", "l.id", "l.id2", "l.chars"
    )


def _stretches(suffixes: DataFrame, min_chars: int) -> DataFrame:
    """Shortest stretches of at least min_chars that begin or end at a line: text_id, at, size.

    Only stretches whose lines all stand in `suffixes` are returned.
    """
    by_text = Window.partitionBy("text_id")
    total = F.sum("chars").over(by_text.orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    placed = suffixes.select("text_id", "at", "chars", total.alias("upto")).withColumn("before", F.col("upto") - F.col("chars"))
    forth = by_text.orderBy("before").rangeBetween(0, min_chars - 1)
    back = by_text.orderBy("upto").rangeBetween(-(min_chars - 1), 0)
    found = placed.select(
        "text_id",
        F.struct(F.col("at"), F.max("at").over(forth).alias("last"), F.count("at").over(forth).alias("size"),
                 (F.max("upto").over(forth) - F.col("before")).alias("chars")).alias("begins"),
        F.struct(F.min("at").over(back).alias("at"), F.col("at").alias("last"), F.count("at").over(back).alias("size"),
                 (F.col("upto") - F.min("before").over(back)).alias("chars")).alias("ends"),
    ).select("text_id", F.explode(F.array("begins", "ends")).alias("s"))
    whole = (F.col("s.chars") >= min_chars) & (F.col("s.last") - F.col("s.at") + 1 == F.col("s.size"))
    return found.where(whole).select("text_id", "s.at", F.col("s.size").cast("int").alias("size")).distinct()


def later_copies(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """text_id (doc_id and a hash of the text) and `removed`, the lines that are later copies.

    Lines are numbered from 0. A later copy lies in a run of at least min_chars
    characters that occurs before, in the order of doc_id and line. Lines without a
    visible character are skipped: they neither break a run nor count.
    """
    lines = _lines(docs)
    keys = ["id", "id2", "chars"]
    suffixes = lines.join(rank_repeated(lines, keys), keys).select("text_id", "at", "line", "chars", "rank")
    suffixes = suffixes.dropDuplicates(["text_id", "at"]).checkpoint()
    stretches = _stretches(suffixes, min_chars).checkpoint()
    longest = stretches.agg(F.max("size")).first()[0] or 0

    copies, ranks, length = None, suffixes.select("text_id", "at", "rank"), 1
    while length <= longest:
        tail = ranks.select("text_id", F.col("at").alias("tail_at"), F.col("rank").alias("tail"))
        prefix = (
            stretches.where(F.col("size").between(length, 2 * length - 1)).join(ranks, ["text_id", "at"])
            .withColumn("tail_at", F.col("at") + F.col("size") - length).join(tail, ["text_id", "tail_at"])
        )
        place = F.struct("text_id", "at")
        interval = prefix.groupBy("size", "rank", "tail").agg(F.min(place).alias("first"))
        later = prefix.join(interval, ["size", "rank", "tail"]).where(place > F.col("first")).select("text_id", "at", "size")
        copies = later if copies is None else copies.union(later)
        if 2 * length <= longest:
            following = Window.partitionBy("text_id").orderBy("at")
            pairs = ranks.select(
                "text_id", "at", F.col("rank").alias("head"),
                F.max("rank").over(following.rangeBetween(length, length)).alias("next"),
            ).where(F.col("next").isNotNull())
            ranks = pairs.join(rank_repeated(pairs, ["head", "next"]), ["head", "next"]).select("text_id", "at", "rank").checkpoint()
        length *= 2
    if copies is None:
        copies = stretches
    covered = copies.select("text_id", F.explode(F.sequence("at", F.col("at") + F.col("size") - 1)).alias("at")).distinct()
    return covered.join(suffixes, ["text_id", "at"]).groupBy("text_id").agg(F.collect_list("line").alias("removed"))


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """docs with the later copies of repeated runs of lines cut from `text`, and `n_removed`.

    The first copy of every line stays. A text whose lines are all later copies
    becomes empty. Null and empty texts, and documents with a null doc_id, stay as they
    are. Equal rows count as one document and stay equal. All columns of docs are kept;
    one named n_removed is replaced.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    text_id = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("version")))
    whole = docs.select(row, text_id.alias("text_id"))
    lines = F.split("row.text", "\n")
    joined = whole.join(later_copies(docs, min_chars), "text_id", "left").withColumn("lines", F.when(F.col("removed").isNotNull(), lines))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    text = F.array_join(F.transform(left, lambda i: F.get(F.col("lines"), i)), "\n")
    cut = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(text)
    kept = [c for c in docs.columns if c != "n_removed"]
    return joined.select(
        *[cut.alias(c) if c == "text" else F.col(f"row.`{c}`") for c in kept],
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"),
    )
