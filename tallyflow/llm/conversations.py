"""Repair of chat conversations: the cheapest edits that give a legal order of roles, by branch and bound."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.llm.frames import WHITE
from tallyflow.tables.layout import cut_lineage

#: Costs of a changed role, an inserted turn, a kept but truncated turn, and a deleted turn.
REROLE = INSERT = TRUNCATED = 3
DELETE = 4
#: Turns that are searched at once are those whose places share all but this many bits.
SLICE_BITS = 6

# A legal conversation is empty, or pairs of a user's and an assistant's turn, after a system turn or none. These are
# the places in it: at the start, after the system's, the user's and the assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_NEVER = 1 << 60


def _turned(place: int) -> int:
    """The place after a turn by whoever of user and assistant speaks next."""
    return ASSISTANT if place == USER else USER


def _inserts(place: int, to: int) -> int:
    """What inserted turns from one place to another cost."""
    if place == to:
        return 0
    if to < USER:
        return _NEVER
    return INSERT if _turned(place) == to else 2 * INSERT


_LINK = [[_inserts(a, b) for b in range(4)] for a in range(4)]


def _edits(turns: str, at: int, place: int) -> Iterator[tuple[str, int, int, int]]:
    """The edits possible at a turn, in order of their initials: initial, next turn, next place, cost."""
    fault, role = turns[2 * at : 2 * at + 2] or "  "
    if fault != " ":
        yield "D", at + 1, place, DELETE
    yield "I", at, _turned(place), INSERT
    if fault in "kt":
        kept = TRUNCATED * (fault == "t")
        if (place, role) in _FOLLOWS:
            yield "K", at + 1, _FOLLOWS[place, role], kept
        yield "R", at + 1, _turned(place), REROLE + kept


def _first_guess(turns: str, place: int) -> list[tuple[int, int]]:
    """(place, cost) before each turn and at the end when each turn is kept if it can be, else given another role."""
    path = [(place, 0)]
    for at in range(len(turns) // 2):
        place, cost = path[-1]
        edits = {name: (to, more) for name, _, to, more in _edits(turns, at, place)}
        to, more = edits.get("K") or edits.get("R") or edits["D"]
        path.append((to, cost + more))
    return path


@lru_cache(1 << 16)
def cheapest_edits(turns: str, entry: int = START) -> dict[int, tuple[int, str]]:
    """For each place that can be reached from ``entry``: the least cost and the edits' initials.

    ``turns`` has two letters a turn: ``k`` for a good one, ``t`` truncated, ``b`` blank or ``d`` duplicate, then the
    role's initial. Among edits of equal cost, those whose initials come first in ASCII order win.

    The search goes depth first over an explicit stack and tries edits in ASCII order. It leaves a prefix out if
    the table of its turn and place has one as good, if another place and inserted turns cost less, or if its cost
    and a lower bound for the turns left exceed the best end known so far.
    """
    n = len(turns) // 2
    bound = [0] * (n + 1)
    for at in range(n - 1, -1, -1):
        fault, role = turns[2 * at : 2 * at + 2]
        bound[at] = bound[at + 1] + (DELETE if fault in "bd" else min(DELETE, TRUNCATED * (fault == "t") + REROLE * (role not in "sua")))
    guess = _first_guess(turns, entry)
    incumbent = guess[n][1] if guess[n][0] >= USER else _NEVER
    tables = [dict() for _ in range(n + 1)]
    stack = [(0, entry, 0, "")]
    while stack:
        at, place, cost, audit = stack.pop()
        table = tables[at]
        if place in table and table[place] <= (cost, audit):
            continue
        if guess[at][1] + _LINK[guess[at][0]][place] < cost or any(c + _LINK[p][place] < cost for p, (c, _) in table.items()):
            continue
        if place >= USER and cost + bound[at] > incumbent + INSERT:  # the other end costs one insert more at most
            continue
        table[place] = (cost, audit)
        if at == n and place >= USER:
            incumbent = min(incumbent, cost)
        stack += [(to, where, cost + more, audit + name) for name, to, where, more in _edits(turns, at, place)][::-1]
    return tables[n]


def joined_edits(slices: Iterable[dict[int, dict[int, tuple[int, str]]]]) -> tuple[int, str]:
    """The cheapest edits of a whole conversation from those of its slices by entry and end.

    Of two series of edits with equal cost for the same turns, neither begins with the other, so the choice within
    a slice stays right whatever follows.
    """
    best = {START: (0, "")}
    for ends in slices:
        ahead = {}
        for entry, (cost, audit) in best.items():
            for end, (more, edits) in ends[entry].items():
                ahead[end] = min(ahead.get(end, (_NEVER, "")), (cost + more, audit + edits))
        best = ahead
    return min(best[end] for end in (START, ASSISTANT) if end in best)


def _search(slices: pd.Series) -> pd.Series:
    return pd.Series([
        [{"entry": a, "end": b, "cost": cost, "audit": audit} for a in range(4) for b, (cost, audit) in cheapest_edits(turns, a).items()]
        for turns in slices
    ])


def _judge(conversations: pd.Series) -> pd.DataFrame:
    rows = []
    for slices in conversations:
        turns, ends = "".join(s["turns"] for s in slices), []
        for s in slices:
            ends.append({a: {} for a in range(4)})
            for o in s["options"]:
                ends[-1][o["entry"]][o["end"]] = (o["cost"], o["audit"])
        faults, roles = turns[::2], turns[1::2]
        legal = sum(a + b in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        rows.append((faults.count("b"), faults.count("d"), faults.count("t"), max(len(roles) - 1, 0) - legal, *joined_edits(ends)))
    return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _turns(turns: DataFrame, conv_col: str, turn_col: str) -> DataFrame:
    """(conv, turn, role, text, said): null roles and texts are empty, ``said`` stands for role and text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    said = F.md5(F.concat(F.char_length(role), F.lit(":"), role, text))
    return turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"), said.alias("said"))


def _same(a: str, b: str) -> Column:
    return F.col(f"{a}.conv").eqNullSafe(F.col(f"{b}.conv"))


def conversation_edits(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """What is wrong with each conversation, and its cheapest edits.

    Returns (id, gaps, blank, duplicate, truncated, illegal, cost, audit). Turns are taken by number, those without
    one first, those with the same number by role and a hash of their text. The first fault counts: blank, the same
    role and text as an earlier turn, or no ``.``, ``!`` or ``?`` at the end. ``gaps`` counts missing turn numbers,
    ``illegal`` neighbours whose roles don't follow each other. ``audit`` has the initials of the edits in order:
    keep, rerole, delete, insert.

    Turns travel as two letters. A sort over all conversations cuts long ones into slices, which are searched on
    their own, so no task gets all turns of a long conversation before they are one short string.

    Null roles and texts count as empty. Rows without a conversation id form one conversation. An empty table gives
    an empty result.
    """
    white = F.rtrim("text", F.lit(WHITE))
    fault = F.when(white == "", "b").when(~F.right(white, F.lit(1)).isin(".", "!", "?"), "t").otherwise("k")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    placed = _turns(turns, conv_col, turn_col).groupBy("conv", "turn", "role", "said").agg(
        F.first(fault).alias("fault"), F.first(initial).alias("initial"), F.count(F.lit(1)).cast("int").alias("copies")
    )
    placed = cut_lineage(placed)
    order = F.struct(F.col("turn").isNotNull(), "turn")
    said = placed.groupBy("conv", "said").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("places")).where("places > 1")
    marked = placed.alias("p").join(said.alias("s"), _same("p", "s") & (F.col("p.said") == F.col("s.said")), "left")
    again = F.when(F.col("fault") == "b", F.lit("b")).otherwise("d")
    once = F.when(F.coalesce(order != F.col("first"), F.lit(False)), again).otherwise(F.col("fault"))
    letters = F.concat(once, "initial", F.repeat(F.concat(again, "initial"), F.col("copies") - 1))
    marked = cut_lineage(marked.select("p.conv", "turn", "role", "p.said", letters.alias("letters")))
    keys = ["conv", "turn", "role", "said"]
    ordered = marked.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    in_order = F.array_sort(F.collect_list(F.struct("at", "letters")))
    slices = ordered.groupBy("conv", F.shiftright("at", SLICE_BITS).alias("slice")).agg(F.array_join(in_order["letters"], "").alias("turns"))
    options = F.pandas_udf(_search, "array<struct<entry:int,end:int,cost:long,audit:string>>")("turns")
    whole = slices.select("conv", F.struct("slice", "turns", options.alias("options")).alias("s")).groupBy("conv").agg(F.array_sort(F.collect_list("s")).alias("s"))
    judge = F.pandas_udf(_judge, "blank long, duplicate long, truncated long, illegal long, cost long, audit string")
    judged = whole.select("conv", judge("s").alias("found")).select("conv", "found.*")
    numbers = placed.groupBy("conv", "turn").agg(F.lit(1)).groupBy("conv").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps")
    )
    found = judged.alias("j").join(numbers.alias("n"), _same("j", "n"))
    return found.select(F.col("j.conv").alias(conv_col), "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns in order, each conversation's after a row with its audit, as they are after the edits."""
    conv, edits, place, at = None, "", START, 0
    for batch in batches:
        out = []

        def insert() -> None:
            nonlocal edits, place, at
            while edits[at : at + 1] == "I":
                place, at = _turned(place), at + 1
                out.append((conv, at, "assistant" if place == ASSISTANT else "user", ""))

        columns = [batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text")]
        for one, audit, role, text in zip(*columns):
            if audit is not None:
                insert()
                conv, edits, place, at = one, audit, START, 0
                continue
            insert()
            edit, at = edits[at], at + 1
            if edit == "K":
                place = _FOLLOWS[place, role[0]]
            elif edit == "R":
                place = _turned(place)
                role = "assistant" if place == ASSISTANT else "user"
            if edit != "D":
                out.append((conv, at, role, text))
        yield _batch(out, ["conv", "position", "role", "text"], [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string()])
    if edits[at:]:
        out, kind = [], batch.schema.field("conv").type
        insert()
        yield _batch(out, ["conv", "position", "role", "text"], [kind, pa.int64(), pa.string(), pa.string()])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each conversation's turns, read as a stream."""
    names, kind, conv, digest = ["conv", "repaired_sha256"], None, None, None
    for batch in batches:
        out, kind = [], batch.schema.field("conv").type
        for one, role, text in zip(*[batch.column(c).to_pylist() for c in ("conv", "role", "text")]):
            if digest is None or one != conv:
                if digest is not None:
                    out.append((conv, digest.hexdigest()))
                conv, digest = one, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield _batch(out, names, [kind, pa.string()])
    if digest is not None:
        yield _batch([(conv, digest.hexdigest())], names, [kind, pa.string()])


def repaired_turns(turns: DataFrame, edits: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """The turns after the edits of :func:`conversation_edits`: (id, position, role, text).

    Positions rise within a conversation. Rows come in order, each conversation's in one partition, where they pass
    as a stream.
    """
    rows = _turns(turns, conv_col, turn_col).withColumn("audit", F.lit(None).cast("string"))
    heads = edits.select(F.col(conv_col).alias("conv"), "audit")
    both = heads.unionByName(rows, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions("conv", F.col("audit").isNull(), "turn", "role", "said").select("conv", "audit", "role", "text")
    kind = both.schema["conv"].dataType.simpleString()
    return both.mapInArrow(_repaired, f"conv {kind}, position long, role string, text string").withColumnRenamed("conv", conv_col)


def conversation_report(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn") -> DataFrame:
    """Faults and edits of each conversation, with the SHA-256 of its repaired ``role:text`` lines."""
    edits = cut_lineage(conversation_edits(turns, conv_col, turn_col))
    repaired = repaired_turns(turns, edits, conv_col, turn_col).withColumnRenamed(conv_col, "conv")
    kind = repaired.schema["conv"].dataType.simpleString()
    digests = repaired.mapInArrow(_digests, f"conv {kind}, repaired_sha256 string")
    found = edits.alias("e").join(digests.alias("d"), F.col(f"e.{conv_col}").eqNullSafe(F.col("d.conv")), "left")
    empty = F.sha2(F.lit("").cast("binary"), 256)
    return found.select("e.*", F.coalesce("repaired_sha256", empty).alias("repaired_sha256"))
