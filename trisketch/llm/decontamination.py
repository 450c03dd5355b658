"""Find and remove passages of evaluation benchmarks in training documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trisketch.llm.storage import free_names

#: A word is a run of digits, letters a-z (either case) and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Most benchmark windows that are broadcast to the executors; more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000


def words_of(text: Column) -> Column:
    """The words of ``text`` with A to Z in lower case; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.filter(F.split(lowered, GAP), lambda w: w != "")


def benchmark_windows(benchmark: DataFrame, n: int) -> DataFrame:
    """Distinct windows of ``n`` words of the items (``item_id``, ``text``), each with the items that hold it.

    An item of fewer words is one shorter window. Items without words have none.
    """
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - n + 1, F.lit(1)))
    windows = items.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("words", i, n))).alias("window"))
    return windows.groupBy("window").agg(F.collect_set("item_id").alias("items")).select(
        F.size("window").alias("width"), F.xxhash64("window").alias("hash"), "window", "items"
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """Mark the words of ``docs`` that lie in a window of ``n`` words of a benchmark item.

    Every window of every document is hashed and looked up among the hashes of
    the benchmark's windows, and each hit is verified word by word. Windows
    are never shuffled while the benchmark has at most ``BROADCAST_WINDOWS``
    of them; only hits are grouped by document.

    Adds ``n_words``, ``hit_spans`` (first word, from 0, and width of each
    window found, in order) and ``items`` (ids of the items found), replacing
    columns of those names. A null or empty text has no words. Repeated rows
    are each marked. An empty benchmark finds nothing, and an item without id
    marks words but is not listed.
    """
    windows = benchmark_windows(benchmark, n)
    widths = sorted(r.width for r in windows.select("width").distinct().collect())  # at most n numbers
    few = windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    if few:
        windows = F.broadcast(windows)

    def hashes(width: int) -> Column:
        starts = F.sequence(F.lit(1), F.size("words") - (width - 1))
        hashed = F.transform(
            starts, lambda i: F.struct(i.alias("at"), F.lit(width).alias("width"), F.xxhash64(F.slice("words", i, width)).alias("hash"))
        )
        return F.when(F.size("words") >= width, hashed).otherwise(F.array().cast("array<struct<at:int,width:int,hash:bigint>>"))

    own_text, found_spans, found_items = free_names(docs, "own_text", "found_spans", "found_items")
    key = [F.col("doc_id").alias("hit_id"), F.xxhash64("text").alias("hit_text")]
    words = docs.select(*key, words_of(F.col("text")).alias("words"))
    all_hashes = F.concat(*map(hashes, widths)) if widths else hashes(n)
    hashed, own_words = words.select("hit_id", "hit_text", "words", F.explode(all_hashes).alias("own")), F.slice("words", F.col("own.at"), F.col("own.width"))
    if not few:  # rows that are shuffled carry their own words only, not those of the whole document
        hashed, own_words = hashed.withColumn("words", own_words), F.col("words")
    found = (
        hashed.join(windows, (F.col("own.hash") == F.col("hash")) & (own_words == F.col("window")))
        .groupBy("hit_id", "hit_text")
        .agg(
            F.sort_array(F.collect_set(F.struct((F.col("own.at") - 1).alias("at"), F.col("own.width").alias("width")))).alias(found_spans),
            F.array_distinct(F.flatten(F.collect_set("items"))).alias(found_items),
        )
    )
    kept = [c for c in docs.columns if c.lower() not in ("n_words", "hit_spans", "items")]
    marked = docs.select(*[F.col(f"`{c}`") for c in kept], F.size(words_of(F.col("text"))).cast("long").alias("n_words"), key[1].alias(own_text))
    same = marked["doc_id"].eqNullSafe(found["hit_id"]) & (marked[own_text] == found["hit_text"])
    return marked.join(found, same, "left").select(
        *[marked[f"`{c}`"] for c in kept],
        "n_words",
        F.coalesce(found_spans, F.array().cast("array<struct<at:int,width:int>>")).alias("hit_spans"),
        F.coalesce(found_items, F.array().cast(found.schema[found_items].dataType)).alias("items"),
    )


def hit_words(spans: Column) -> Column:
    """Positions (from 0) of all words inside ``hit_spans``, each once."""
    return F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["at"], s["at"] + s["width"] - 1))))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents that hold no benchmark window, with their own columns."""
    return find_contamination(docs, benchmark, n).where(F.size("hit_spans") == 0).select(*[f"`{c}`" for c in docs.columns])


def cut_contaminated(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """``docs`` with all words inside benchmark windows cut out of ``text``.

    Each cut word goes with the spaces and signs behind it; other texts stay as they are.
    """
    pieces = F.regexp_extract_all(F.col("text"), F.lit(f"{WORD}(?:{GAP})?"), F.lit(0))
    places = F.sequence(F.lit(0), F.size("pieces") - 1)
    kept = F.transform(F.array_except(places, hit_words(F.col("hit_spans"))), lambda i: F.get("pieces", i))
    cut = F.concat(F.regexp_extract("text", f"^(?:{GAP})?", 0), F.array_join(kept, ""))
    marked = find_contamination(docs, benchmark, n).withColumn("pieces", F.when(F.size("hit_spans") > 0, pieces))
    return marked.withColumn("text", F.when(F.size("hit_spans") > 0, cut).otherwise(F.col("text"))).select(*[f"`{c}`" for c in docs.columns])
