"""Finding benchmark passages in training documents, with DataFrame operations only.

A benchmark item is cut into windows of ten words. A cheap pass compares hashes of all document
windows with the hash set of benchmark windows; documents without a hit are done. In the others,
windows are compared as text, so a result never rests on a hash.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import keep_splits, lower_ascii

WINDOW = 10
#: Up to this many different windows, hash set and texts travel with the plan (about 5 MB). With more,
#: windows are joined.
HASH_SET_LIMIT = 50_000

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LONG = 1 << 30


def words_of(text: Column) -> Column:
    """Words of a text: runs of digits, letters and non-ASCII characters, A-Z in lower case."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _SEPARATORS), "")


def add_windows(rows: DataFrame, words: str, size: int, to: str,
                join: Callable[[Column, Column], Column]) -> DataFrame:
    """Add column ``to``: for each position of array ``words``, ``size`` neighbours joined by ``join``.

    Windows of 2, 4, 8 ... elements are each made from two of half the size, so the work per
    position grows with the logarithm of ``size``. Positions too near the end join with null.
    """
    made, bit, done = words, 1, 0
    result = None
    while True:
        if size & bit:
            part = F.slice(made, done + 1, _LONG) if done else F.col(made)
            result = part if result is None else F.zip_with(result, part, join)
            done += bit
        if done == size:
            return rows.withColumn(to, result)
        bit *= 2
        wider = f"{to}_{bit}"
        rows = rows.withColumn(wider, F.zip_with(made, F.slice(made, bit // 2 + 1, _LONG), join))
        made = wider


def _as_text(left: Column, right: Column) -> Column:
    return F.concat(left, F.lit(" "), right)


def _as_hash(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right)


def _with_hashes(rows: DataFrame, size: int) -> DataFrame:
    hashed = rows.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))
    return add_windows(hashed, "hashes", size, f"hash{size}", _as_hash)


def benchmark_windows(benchmark: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """Different windows of all items: ``size`` in words, ``window`` text, ``hash`` and ``items``.

    An item with fewer words than a window is one window; one without words has none.
    """
    items = benchmark.select(F.col(key).cast("string").alias("item"), words_of(F.col(text)).alias("words"))
    short = items.where(F.size("words").between(1, WINDOW - 1)).select(
        "item", F.size("words").alias("size"), F.array_join("words", " ").alias("window"))
    long = add_windows(items.where(F.size("words") >= WINDOW), "words", WINDOW, "windows", _as_text)
    long = long.select("item", F.lit(WINDOW).alias("size"), F.explode("windows").alias("window"))
    return (short.unionByName(long).where(F.col("window").isNotNull())
            .groupBy("size", "window").agg(F.collect_set("item").alias("items")))


def _placed(windows: str, size: int) -> Column:
    return F.transform(windows, lambda window, at: F.struct(
        at.alias("at"), F.lit(size).alias("size"), window.alias("window")))


def _hits_by_set(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Column ``hits`` for windows few enough to travel with the plan; no row leaves its task."""
    by_size: dict[int, list[str]] = {}
    for row in windows.select("size", "window").toLocalIterator():
        by_size.setdefault(row["size"], []).append(row["window"])
    suspect = F.lit(False)
    for size in by_size:
        own = windows.where(F.col("size") == size).select(F.split("window", " ").alias("words"))
        codes = _with_hashes(own, size).select(F.get(f"hash{size}", F.lit(0)).alias("code")).distinct()
        known = ",".join(f"bigint('{row['code']}')" for row in codes.toLocalIterator())
        rows = _with_hashes(rows, size)
        suspect = suspect | F.expr(f"exists(hash{size}, h -> h in ({known}))")
    rows = rows.select("doc", "n_words", F.when(suspect, F.col("words")).alias("words"))
    found = []
    for size, texts in by_size.items():
        rows = add_windows(rows, "words", size, f"text{size}", _as_text)
        # Words hold no quotes or backslashes, so they can stand in an expression as they are.
        known = ",".join(f"'{text}'" for text in texts)
        rows = rows.withColumn(f"placed{size}", _placed(f"text{size}", size))
        found.append(F.expr(f"filter(placed{size}, p -> p.window in ({known}))"))
    none = F.array().cast("array<struct<at:int,size:int,window:string>>")
    return rows.select("doc", "n_words", F.coalesce(F.concat(*found), none).alias("hits"))


def _hits_by_join(rows: DataFrame, windows: DataFrame) -> DataFrame:
    """Column ``hits`` for any number of windows."""
    keep_splits(rows.sparkSession)
    rows = rows.withColumn("row", F.monotonically_increasing_id())
    spots = []
    placed = rows.select("row", "words")
    for size in [row["size"] for row in windows.select("size").distinct().collect()]:
        placed = add_windows(placed, "words", size, f"text{size}", _as_text)
        spots.append(_placed(f"text{size}", size))
    spread = placed.select("row", F.explode(F.concat(*spots)).alias("hit"))
    known = windows.select(F.struct("size", "window").alias("known"))
    hits = spread.join(known, F.struct("hit.size", "hit.window") == F.col("known"), "left_semi")
    hits = hits.groupBy("row").agg(F.array_sort(F.collect_list("hit")).alias("hits"))
    none = F.array().cast("array<struct<at:int,size:int,window:string>>")
    return rows.join(hits, "row", "left").select("doc", "n_words", F.coalesce("hits", none).alias("hits"))


def find_benchmark_text(docs: DataFrame, windows: DataFrame, text: str = "text",
                        limit: int = HASH_SET_LIMIT) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with the benchmark windows that occur in its whole text.

    ``n_words`` counts the words, and ``n_hit`` those inside any occurrence of a window. ``hits``
    lists the occurrences: place of the first word, from 0, size in words, and text. A null text
    has no words. Repeated rows are judged one by one. ``windows`` come from
    :func:`benchmark_windows`; without any, nothing is hit. With more than ``limit`` of them,
    ``docs`` must be read from files, since rows are then told apart by their place in them.
    """
    rows = docs.select(F.struct("*").alias("doc"), words_of(F.col(text)).alias("words"))
    rows = rows.select("doc", "words", F.size("words").cast("long").alias("n_words"))
    count = windows.count()
    if count:
        rows = _hits_by_set(rows, windows) if count <= limit else _hits_by_join(rows, windows)
    else:
        rows = rows.withColumn("hits", F.array().cast("array<struct<at:int,size:int,window:string>>"))
    inside = F.flatten(F.transform("hits", lambda h: F.sequence(h["at"], h["at"] + h["size"] - 1)))
    found = F.struct("n_words", F.size(F.array_distinct(inside)).cast("long").alias("n_hit"), "hits")
    # A filter on the counts would repeat the whole search in the scan; it can't pass a generator.
    return rows.select("doc", F.inline_outer(F.array(found)))


def items_hit(found: DataFrame, windows: DataFrame, key: str = "doc_id") -> DataFrame:
    """``key``, ``n_words``, ``n_hit`` and the sorted ids of the ``items`` whose windows occur, per row.

    An item without id makes words hit but is not listed.
    """
    texts = F.array_distinct(F.transform("hits", lambda h: F.struct(h["size"].alias("size"), h["window"].alias("window"))))
    rows = found.select(F.col("doc")[key].alias(key), "n_words", "n_hit", texts.alias("windows"),
                        F.monotonically_increasing_id().alias("row"))
    spread = rows.select("row", key, "n_words", "n_hit", F.explode_outer("windows").alias("at")).select(
        "row", key, "n_words", "n_hit", "at.size", "at.window")
    items = spread.join(windows, ["size", "window"], "left").groupBy("row", key, "n_words", "n_hit").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return items.drop("row")
