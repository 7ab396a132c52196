"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by pairs of a user and an assistant turn. The
cheapest edits that lead there are found by weighted interval parsing. The grammar's symbols name how far
a stretch of turns takes the conversation: from one stage of the pattern to another. Each rule joins two
neighbouring stretches (Chomsky normal form), every cell of the chart keeps the cheapest edits of its
symbol, and cells are closed under inserted turns. As a stretch has a rule for every stage in between, all
ways to cut it give the same cells, so the chart is built bottom-up from stretches that double in length.

Long conversations are parsed in blocks on many tasks, whose cells are joined in the same way.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkrank.llm.shared import stored

#: Costs of giving a turn another role, deleting it, inserting an empty one, and keeping a truncated one.
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns per block, as a power of two, and blocks joined at once.
BLOCK_BITS, JOINED = 12, 64
#: Turns of a repaired conversation sent on at once.
SENT = 1 << 16

WHITE = " \t\n\x0b\f\r"
#: A turn's symbol is a digit to base 16: four times its role's place here, plus its fault's place.
ROLES = ("s", "u", "a")
FAULTS = ("none", "truncated", "blank", "duplicate")
_ILLEGAL = r"[0-3](?=[^4-7])|[4-7](?=[^89ab])|[89ab](?=[^4-7])|[c-f](?=.)"

#: Stages of the pattern: nothing yet, after the system turn, after a user turn, after an assistant turn.
_NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
_ENDS = (0, 3)

Cells = dict[tuple[int, int], tuple[int, str]]


def _join(left: Cells, right: Cells) -> Cells:
    """Cheapest edits of two neighbouring stretches; of equal cost, those first in the alphabet."""
    found: Cells = {}
    for (start, middle), (cost, edits) in left.items():
        for (other, end), (more, further) in right.items():
            if middle == other:
                made = cost + more, edits + further
                if (start, end) not in found or made < found[start, end]:
                    found[start, end] = made
    return found


def _join_all(spans: list[Cells]) -> Cells:
    while len(spans) > 1:
        spans = [_join(*spans[k:k + 2]) if k + 1 < len(spans) else spans[k] for k in range(0, len(spans), 2)]
    return spans[0]


def _closure() -> Cells:
    """Cells of a stretch without turns: nothing, or inserted turns."""
    still = {(stage, stage): (0, "") for stage in range(4)}
    one = still | {(start, end): (INSERT, "I") for role in "ua" for start, end in _NEXT[role].items()}
    return _join(one, one)


INSERTED = _closure()


@lru_cache(maxsize=None)
def _turn_cells(symbol: str) -> Cells:
    """Cells of one turn, with turns inserted around it."""
    role, fault = divmod(int(symbol, 16), 4)
    cells = {(stage, stage): (DELETE, "D") for stage in range(4)}
    if FAULTS[fault] in ("none", "truncated"):
        cost = TRUNCATED if FAULTS[fault] == "truncated" else 0
        cells |= {(start, end): (REROLE + cost, "R") for new in "ua" for start, end in _NEXT[new].items()}
        if role < len(ROLES):
            cells |= {(start, end): (cost, "K") for start, end in _NEXT[ROLES[role]].items()}
    return _join(_join(INSERTED, cells), INSERTED)


@lru_cache(maxsize=1 << 16)
def _short_cells(symbols: str) -> Cells:
    return _join_all([_turn_cells(symbol) for symbol in symbols])


def parse(symbols: str) -> Cells:
    """Cells of a stretch of turns: (stage before, stage after) with the cheapest cost and edits."""
    return _join_all([_short_cells(symbols[k:k + 8]) for k in range(0, len(symbols), 8)])


_CELLS = "array<struct<start: int, end: int, cost: bigint, edits: string>>"


def _as_rows(cells: Cells) -> list[dict]:
    return [{"start": s, "end": e, "cost": cost, "edits": edits} for (s, e), (cost, edits) in cells.items()]


def _as_cells(rows: list[dict]) -> Cells:
    return {(c["start"], c["end"]): (c["cost"], c["edits"]) for c in rows}


_CELL_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))


def _parsed(symbols: pa.Array) -> pa.Array:
    return pa.array([_as_rows(parse(s)) for s in symbols.to_pylist()], _CELL_TYPE)


def _joined(spans: pa.Array) -> pa.Array:
    return pa.array([_as_rows(_join_all([_as_cells(cells) for cells in row])) for row in spans.to_pylist()], _CELL_TYPE)


def _with_symbols(turns: DataFrame) -> DataFrame:
    """``id``, ``conv`` and ``symbol`` of every turn."""
    firsts = turns.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("id").alias("id")).select("id", F.lit(True).alias("new"))
    end = F.rtrim("text", F.lit(WHITE))
    known = turns.select("id", "conv", F.left("role", F.lit(1)).alias("initial"), F.right(end, F.lit(1)).alias("last"))
    fault = (F.when(F.col("last") == "", 2).when(F.col("new").isNull(), 3)
             .when(~F.col("last").isin(".", "!", "?"), 1).otherwise(0))
    role = F.coalesce(*(F.when(F.col("initial") == name, place) for place, name in enumerate(ROLES)), F.lit(len(ROLES)))
    return known.join(firsts, "id", "left").select("id", "conv", F.lower(F.hex(role * 4 + fault)).alias("symbol"))


def _edited(parsed: DataFrame) -> DataFrame:
    """The turns of each repaired conversation: place, id of the old turn, and role where it is new."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                edits = np.frombuffer(row["audit"].encode(), np.uint8)
                ids = np.concatenate([b["start"] + np.arange(b["size"]) for b in row["blocks"]])
                ids = ids[np.maximum(np.cumsum(edits != ord("I")) - 1, 0)]
                kept = np.flatnonzero(edits != ord("D"))
                # A repaired conversation ends with the assistant, and roles take turns before that.
                roles = np.array(["assistant", "user"])[(len(kept) - 1 - np.arange(len(kept))) % 2]
                for k in range(0, len(kept), SENT):
                    part = kept[k:k + SENT]
                    yield pa.RecordBatch.from_arrays([
                        pa.array([row["conv"]] * len(part), pa.int64()), pa.array(k + np.arange(len(part))),
                        pa.array(ids[part], pa.int64(), mask=edits[part] == ord("I")),
                        pa.array(roles[k:k + SENT], pa.string(), mask=edits[part] == ord("K"))], names=["conv", "place", "id", "new_role"])

    return parsed.select("conv", "audit", "blocks").mapInArrow(edit, "conv long, place long, id long, new_role string")


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest repair of every conversation, and the turns of the repaired ones.

    The first table has ``key``, ``gaps`` (missing numbers between the first and last turn), turns that are
    ``blank``, ``duplicate`` (role and text seen earlier) or ``truncated`` (no closing mark at the end), each
    counted under its first fault, ``illegal`` changes of role, the ``cost`` of the repair and its ``audit``:
    K for a turn kept, R for one with another role, D deleted, I inserted. Blank and duplicate turns always go.
    The second has ``key``, ``place`` from 0, ``role`` and ``text``; inserted turns have an empty text.

    Turns are taken in order of their number, those without one first, equal ones by role and text. A null
    role or text counts as one space. Turns with a null key form one conversation. A conversation may have
    any number of turns.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(key).cast("long").alias("conv"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, space).alias("role"), F.coalesce(text, space).alias("text"))
    order = ["conv", "turn", "role", "text"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = stored(rows.withColumn("id", F.monotonically_increasing_id()), "turns")

    block = F.shiftright("id", BLOCK_BITS).alias("block")
    listed = F.array_sort(F.collect_list(F.struct("id", "symbol")))
    blocks = _with_symbols(rows).groupBy("conv", block).agg(listed.alias("turns")).select(
        "conv", F.array_join(F.col("turns.symbol"), "").alias("symbols"), F.col("turns")[0]["id"].alias("start"))
    earlier = Window.partitionBy("conv").orderBy("start")
    blocks = blocks.withColumn("number", F.row_number().over(earlier) - 1).withColumn(
        "before", F.lag(F.right("symbols", F.lit(1)), 1, "").over(earlier))
    blocks = stored(blocks.withColumn("cells", F.arrow_udf(_parsed, _CELLS)("symbols")), "turn-blocks")

    spans = blocks.select("conv", "number", "cells")
    while not spans.where("number > 0").isEmpty():
        together = spans.groupBy("conv", F.floor(F.col("number") / JOINED).alias("number")).agg(
            F.array_sort(F.collect_list(F.struct("number", "cells"))).alias("spans"))
        spans = stored(together.select("conv", "number", F.arrow_udf(_joined, _CELLS)(F.col("spans.cells")).alias("cells")), "turn-spans")
    ended = F.filter("cells", lambda cell: (cell["start"] == 0) & cell["end"].isin(*_ENDS))
    best = F.array_min(F.transform(ended, lambda cell: F.struct(cell["cost"].alias("cost"), cell["edits"].alias("audit"))))
    spans = spans.select(F.col("conv").alias("key"), best.alias("best"))

    count = lambda column, pattern: F.sum(F.regexp_count(column, F.lit(pattern))).cast("long")
    faults = blocks.groupBy("conv").agg(
        count("symbols", "[26ae]").alias("blank"), count("symbols", "[37bf]").alias("duplicate"),
        count("symbols", "[159d]").alias("truncated"), count(F.concat("before", "symbols"), _ILLEGAL).alias("illegal"),
        F.array_sort(F.collect_list(F.struct("start", F.length("symbols").alias("size")))).alias("blocks"))
    numbers = rows.groupBy("conv", "turn").count().groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")).withColumnRenamed("conv", "at")
    same = lambda name: F.col("conv").eqNullSafe(F.col(name))
    parsed = stored(faults.join(spans, same("key")).join(numbers, same("at")).select(
        "conv", "gaps", "blank", "duplicate", "truncated", "illegal", "best.cost", "best.audit", "blocks"), "repairs")

    repaired = _edited(parsed).join(rows.select("id", "role", "text"), "id", "left").select(
        F.col("conv").alias(key), "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return parsed.drop("blocks").withColumnRenamed("conv", key), repaired


def digest_in_order(rows: DataFrame, key: str, order: str, line: str) -> DataFrame:
    """``(key, sha256)`` of the values of ``line`` in ``order``, joined by newlines; rows are hashed as they pass."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, made, keys, found = None, None, [], []
        for batch in batches:
            for one, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if made is None or one != at:
                    if made is not None:
                        keys.append(at)
                        found.append(made.hexdigest())
                    at, made = one, hashlib.sha256(text.encode())
                else:
                    made.update(b"\n" + text.encode())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(found, pa.string())], names=["key", "sha256"])
            keys, found = [], []
        if made is not None:
            yield pa.RecordBatch.from_arrays([pa.array([at], pa.int64()), pa.array([made.hexdigest()])], names=["key", "sha256"])

    together = rows.repartition(key).sortWithinPartitions(key, order).select(F.col(key).cast("long"), line)
    return together.mapInArrow(digest, "key long, sha256 string").withColumnRenamed("key", key)
