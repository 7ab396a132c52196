"""Removing repeated and nearly repeated lines, with DataFrame operations only.

Lines are compared as sets of words by Jaccard similarity. An exact set-similarity join finds the
matches: the words of every line are ordered from rare to frequent, so two similar lines must share
one of their first few words. Where very many lines share a word, they must share a second one among
the first few as well. Lines that do are checked by length, by the place of the shared word and by a
128-bit summary of the words, and the few pairs left are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.shared import discard, keep_splits, stored

THRESHOLD = 0.8
#: Word frequencies are kept in this many hash buckets, whatever the vocabulary.
FREQUENCY_BUCKETS = 1 << 20
#: Lines that share a word are compared all with each other up to this many.
FEW_SHARERS = 600
#: Bits of the filters that keep rows without a partner out of joins.
FILTER_BITS = 1 << 20
#: Two longs that sum up a line's words, half of them each.
SUMMARY = ("bits", "more_bits")
#: What a line leaves at each of its first words. ``before`` and ``between`` are the words just before the
#: one or two it is found by.
POSTED = ("number", "n", "place", "before", "between", *SUMMARY)


def _bit(number: Column) -> Column:
    """A long with one bit set, chosen by the last six bits of ``number``."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), number.bitwiseAND(63).cast("int"))


def _lines(rows: DataFrame) -> DataFrame:
    """Lines with a word: their document's row, their place in it, and their number in the table.

    ``id`` is a hash of the line.
    """
    lines = rows.select("row", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.trim("line") != "").select(
        "row", "at", "line", F.monotonically_increasing_id().alias("number"), F.xxhash64("line").alias("id"))


def _frequency_classes(rows: DataFrame) -> Column:
    """One array with the frequency class of every bucket of words, rising with the logarithm.

    Classes are shifted to where :func:`_word_set` puts them.
    """
    words = rows.select(F.explode(F.split(F.replace("text", F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    counts = words.groupBy(F.xxhash64("word").bitwiseAND(FREQUENCY_BUCKETS - 1).alias("bucket")).count()
    every = rows.sparkSession.range(FREQUENCY_BUCKETS).withColumnRenamed("id", "bucket").join(counts, "bucket", "left")
    level = F.shiftleft(F.floor(F.log2(F.coalesce("count", F.lit(0)) + 1) * 64).cast("long"), 51).alias("level")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("bucket", level))), lambda b: b["level"])).scalar()


def _word_set(line: str, classes: str) -> Column:
    """Distinct words of a line as numbers that sort from rare to frequent."""

    def number(code: Column) -> Column:
        level = F.get(classes, code.bitwiseAND(FREQUENCY_BUCKETS - 1).cast("int"))
        return level.bitwiseOR(F.shiftrightunsigned(code, 13))

    codes = F.transform(F.array_remove(F.split(F.col(line), " "), ""), lambda word: F.xxhash64(word))
    return F.sort_array(F.transform(F.array_distinct(codes), number))


def _first_words(n: Column, threshold: float) -> Column:
    """How many of its rarest words a line of ``n`` words must show: similar lines share one of them."""
    return (n - F.ceil(n * threshold - 1e-9) + 1).cast("int")


def _with_many_rows(posted: DataFrame, key: str) -> DataFrame:
    """Values of ``key`` with more rows than lines are compared all with each other."""
    return posted.groupBy(key).count().where(F.col("count") > FEW_SHARERS).select(key)


def _least_shared(n: Column, m: Column, threshold: float) -> Column:
    """Words that sets of sizes ``n`` and ``m`` must share to be similar enough."""
    return F.ceil((n + m) * (threshold / (1 + threshold)) - 1e-9)


def _summary(words: str, half: int) -> Column:
    """One bit for each of 64 groups of words: whether an odd number of the line's words are in it.

    Only words whose seventh bit equals that of ``half`` count.
    """
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, word: F.when(
        word.bitwiseAND(64) == half, bits.bitwiseXOR(_bit(word))).otherwise(bits))


def _matching(lines: DataFrame, others: DataFrame, threshold: float, once: bool = True) -> DataFrame:
    """Numbers (later, earlier) of lines that share a word and pass the filters, and how far apart they seem.

    The filters compare the summaries, the lengths and the places of the shared word; none drops a match.
    With ``once``, two lines need to be found only by the rarest words they share: lines that also share
    the word before it are left to that word, and only words from this one on can be shared.
    """
    met = lines.alias("own").join(others.alias("other"), F.col("own.word") == F.col("other.word"))
    later, earlier = F.col("own.number"), F.col("other.number")
    n, m, at, other_at = (F.col(c) for c in ("own.n", "other.n", "own.place", "other.place"))
    needed = _least_shared(n, m, threshold)
    reach = F.least(n - at, m - other_at) + (0 if once else F.least(at, other_at))
    apart = sum(F.bit_count(F.col(f"own.{c}").bitwiseXOR(F.col(f"other.{c}"))) for c in SUMMARY)
    close = ((earlier < later) & (apart <= n + m - 2 * needed)
             & (F.least(n, m) >= F.greatest(n, m) * threshold - 1e-9) & (reach >= needed))
    if once:
        for word in ("before", "between"):
            close &= F.coalesce(F.col(f"own.{word}") != F.col(f"other.{word}"), F.lit(True))
    return met.where(close).select(later.alias("later"), earlier.alias("earlier"), apart.alias("apart"))


def _may_hold(table: DataFrame, key: str) -> Column:
    """False for most values of ``key`` that ``table`` lacks, by a filter of fixed size; true for all it has."""
    slot = F.shiftrightunsigned(key, 6).bitwiseAND(FILTER_BITS // 64 - 1).cast("int")
    bits = {r["slot"]: r["bits"] for r in
            table.groupBy(slot.alias("slot")).agg(F.bit_or(_bit(F.col(key))).alias("bits")).collect()}
    filled = F.split(F.lit(",".join(str(bits.get(k, 0)) for k in range(FILTER_BITS // 64))), ",").cast("array<bigint>")
    return F.get(filled, slot).bitwiseAND(_bit(F.col(key))) != 0


def _verified(pairs: DataFrame, sets: DataFrame, lines: DataFrame, threshold: float) -> DataFrame:
    """Numbers of later lines whose words match those of an earlier line of ``pairs`` (later, earlier)."""
    ends = pairs.select(F.explode(F.array("later", "earlier")).alias("number")).distinct()
    ids = stored(ends.join(sets.select("number", "id"), "number"), "line-ids")
    wanted = _may_hold(ids, "id")
    words = F.array_distinct(F.transform(F.array_remove(F.split("line", " "), ""), lambda word: F.xxhash64(word)))
    found = lines.where(wanted).join(ids, ["number", "id"]).select("number", words.alias("words"))
    both = (pairs.join(found.select(F.col("number").alias("later"), F.col("words").alias("a")), "later")
            .join(found.select(F.col("number").alias("earlier"), F.col("words").alias("b")), "earlier"))
    similar = F.size(F.array_intersect("a", "b")) >= _least_shared(F.size("a"), F.size("b"), threshold)
    matched = stored(both.where(similar).select(F.col("later").alias("number")).distinct(), "line-matches")
    discard(ids)
    return matched


def find_repeated_lines(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Places (``row``, ``at``) of lines that repeat or nearly repeat an earlier line."""
    keep_splits(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.lower(F.col(text)).alias("text"))
    lines = _lines(rows)
    sets = lines.withColumn("classes", _frequency_classes(rows)).select("id", "number", _word_set("line", "classes").alias("words"))
    n = F.size("words")
    summary = [_summary("words", half).alias(c) for c, half in zip(SUMMARY, (0, 64))]
    prefix = F.slice("words", F.lit(1), _first_words(n, threshold) + 1)
    sets = sets.select("id", F.struct("number", n.alias("n"), *summary, prefix.alias("prefix")).alias("set"))
    sets = stored(sets.groupBy("id").agg(F.min("set").alias("set")).select("id", "set.*"), "line-sets")

    first = F.slice("prefix", F.lit(1), _first_words(F.col("n"), threshold))
    posted = sets.select(F.posexplode(first).alias("place", "word"), "number", "n", *SUMMARY, "prefix")
    posted = posted.withColumn("before", F.get("prefix", F.col("place") - 1))
    posted = posted.withColumn("between", F.lit(None).cast("long"))
    common = stored(_with_many_rows(posted, "word"), "line-words")
    few = posted.join(common, "word", "left_anti").select("word", *POSTED)
    # Similar lines share two of these words, but for lines of a single word.
    later = F.slice("prefix", F.col("place") + 2, F.size("prefix"))
    second = F.posexplode(F.when(F.size(later) > 0, later).otherwise(F.array(F.lit(0).cast("long")))).alias("at", "second")
    pairs = posted.join(common, "word").select("*", later.alias("later"), second)
    pairs = pairs.withColumn("between", F.get("later", F.col("at") - 1)).select(
        F.xxhash64("word", "second").alias("word"), *POSTED)
    shared = stored(_with_many_rows(pairs, "word"), "line-words")
    paired = pairs.join(shared, "word", "left_anti")
    many = stored(pairs.join(shared, "word").select("word", *POSTED), "line-words")
    # Of many lines with the same word, each meets the earliest first. That settles large groups.
    earliest = many.groupBy("word").agg(F.min(F.struct(*POSTED)).alias("first")).select("word", "first.*")
    near = _matching(few, few, threshold).unionByName(_matching(paired, paired, threshold))
    near = stored(near.unionByName(_matching(many, earliest, threshold, once=False)).distinct(), "line-pairs")
    # A line needs one match only: the most promising one is compared first.
    best = near.groupBy("later").agg(F.min_by("earlier", "apart").alias("earlier"))
    settled = _verified(best, sets, lines, threshold)
    # The rest are compared with all earlier lines.
    open_ = many.join(settled, "number", "left_anti").select("word", *POSTED)
    rest = near.join(settled.withColumnRenamed("number", "later"), "later", "left_anti").unionByName(
        _matching(open_, many, threshold)).select("later", "earlier").distinct()
    rest = stored(rest, "line-pairs")
    matched = settled if rest.isEmpty() else settled.unionByName(_verified(rest, sets, lines, threshold)).distinct()
    discard(near, many, common, shared, rest)
    matched = matched.withColumn("matched", F.lit(True))

    firsts = sets.select("id", "number").join(matched, "number", "left").select("id", F.col("number").alias("first"), "matched")
    return lines.select("id", "row", "at", "number").join(firsts, "id").where(
        F.col("matched") | (F.col("number") != F.col("first"))).select("row", "at")


def remove_repeated_lines(docs: DataFrame, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Each row of ``docs`` as struct ``doc``, with its text without repeated lines as ``kept_text``.

    Lines are compared without regard to case, as sets of words between spaces. A line goes when
    its Jaccard similarity with any earlier line is at least ``threshold``; earlier means before
    it in the table. Lines without words stay. ``n_lines`` and ``n_removed`` count
    the lines with words and those removed. A null text stays null. ``docs`` must be read from
    files, since rows are told apart by their place in them.
    """
    gone = find_repeated_lines(docs, text, threshold).groupBy("row").agg(F.collect_set("at").alias("gone"))
    rows = docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"))
    marked = rows.join(gone, "row", "left")
    whole = F.col("doc")[text]
    lines = F.split(whole, "\n")
    pick = F.filter(lines, lambda _, at: ~F.array_contains("gone", at))
    return marked.select(
        "doc", F.when(F.col("gone").isNull(), whole).otherwise(F.array_join(pick, "\n")).alias("kept_text"),
        F.size(F.filter(lines, lambda line: F.trim(line) != "")).alias("n_lines"),
        F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))
