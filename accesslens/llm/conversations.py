"""Repairs the turn order of conversations with the cheapest edits.

A sound conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. A generalised LR parser reads the turns of a
damaged one. It tries every edit of a turn at once and keeps all stacks that
result in one graph. Stacks with equal symbols are merged, and only the one
with the smallest cost stays, on ties the one whose edits come first in ASCII
order. All edit lists that meet in one place have dealt with the same turns,
so none is the beginning of another, and their order holds whatever follows.

The parser sees one byte a turn. Texts are read again when the edits are
applied, turn by turn, so a task never holds a whole conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"

REROLE_COST = INSERT_COST = TRUNCATED_COST = 3
DELETE_COST = 4

# A turn's byte is 4 * its role + its fault. Roles are told apart by their first letter.
ROLES = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
LEGAL_PAIRS = {"su", "ua", "au"}

# What the parser's stack can hold; T stands for pairs that are complete.
STACKS = ("", "s", "T", "u", "su", "Tu")
COMPLETE = {"ua", "sua", "Tua"}
MAX_INSERTS = 2
# A stack's link to the one before it: its place in STACKS and the edits in between.
LINKS = [(before, "I" * inserts + edit) for before in range(len(STACKS)) for inserts in range(MAX_INSERTS + 1)
         for edit in "DKR"]
# Results of short conversations are remembered, as the same patterns come again and again.
SHORT = 64

PLAN = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
        "audit string")
REPAIRED = "conv_id bigint, place bigint, edit string, role string, text string"
BATCH_ROWS, BATCH_CHARS = 4096, 1 << 20


def _shift(stack: str, role: str) -> str | None:
    """The stack with ``role`` on it, complete pairs reduced; None if the grammar doesn't allow it."""
    longer = stack + role
    return "T" if longer in COMPLETE else longer if role and longer in STACKS else None


def _next_role(stack: str) -> str:
    return "a" if stack.endswith("u") else "u"


@functools.cache
def _moves(before: int, code: int) -> list[tuple[int, int, str, int]]:
    """All (stack, cost, edits, link) that one turn can lead to from a stack."""
    role, fault = "".join(ROLES[code >> 2:(code >> 2) + 1]), code & 3
    kept_cost = TRUNCATED_COST if fault == TRUNCATED else 0
    moves, stack = [], STACKS[before]
    for inserts in range(MAX_INSERTS + 1):
        ways = [("D", stack, DELETE_COST)]
        if fault not in (BLANK, DUPLICATE):
            ways += [("K", _shift(stack, role), kept_cost),
                     ("R", _shift(stack, _next_role(stack)), REROLE_COST + kept_cost)]
        moves += [(STACKS.index(after), cost + INSERT_COST * inserts, "I" * inserts + edit,
                   LINKS.index((before, "I" * inserts + edit)))
                  for edit, after, cost in ways if after is not None]
        stack = _shift(stack, _next_role(stack))
    return moves


def cheapest_edits(codes: bytes) -> tuple[int, str]:
    """Cost and edits (K keep, R rerole, D delete, I insert) of the best repair of a conversation."""
    best = {0: (0, 0)}
    graph = bytearray()
    for code in codes:
        found: dict[int, tuple[int, int, str, int]] = {}
        for stack, (cost, order) in best.items():
            for after, extra, edits, link in _moves(stack, code):
                way = (cost + extra, order, edits, link)
                if after not in found or way < found[after]:
                    found[after] = way
        ranked = sorted(found, key=lambda stack: found[stack][1:3])
        best = {stack: (found[stack][0], order) for order, stack in enumerate(ranked)}
        graph += bytes(found[stack][3] if stack in found else 0 for stack in range(len(STACKS)))
    ends = []
    for at, (cost, order) in best.items():
        stack = STACKS[at]
        for inserts in range(MAX_INSERTS + 1):
            if stack in ("", "T"):
                ends.append((cost + INSERT_COST * inserts, order, "I" * inserts, at))
            stack = _shift(stack, _next_role(stack))
    cost, _, last, stack = min(ends)
    edits = [last]
    for row in range(len(codes) - 1, -1, -1):
        stack, done = LINKS[graph[row * len(STACKS) + stack]]
        edits.append(done)
    return cost, "".join(reversed(edits))


@functools.lru_cache(1 << 16)
def _examine(codes: bytes) -> tuple[int, int, int, int, int, str]:
    """Blank, duplicate and truncated turns, illegal neighbours, and the best repair."""
    faults = bytes(c & 3 for c in codes)
    roles = ["".join(ROLES[c >> 2:(c >> 2) + 1]) for c in codes]
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False))
    return (*(faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)), illegal, *cheapest_edits(codes))


def _in_order(turns: DataFrame, first: Sequence[str] = (), last: Sequence[str] = ()) -> DataFrame:
    """Sorts whole conversations by turn; equal turns by role, then by a hash of their text."""
    return turns.sortWithinPartitions("conv_id", *first, F.asc_nulls_first("turn"), "role", "digest", *last)


def _prepared(turns: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit(""))
    return turns.select(F.col("conv_id").cast("bigint"), F.col("turn").cast("bigint"),
                        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.md5(text).alias("digest"))


def _code(seen_before: Column, is_blank: Column, is_cut: Column, role: Column) -> Column:
    kind = F.lit(len(ROLES))
    for i, letter in enumerate(ROLES):
        kind = F.when(F.substring(role, 1, 1) == letter, i).otherwise(kind)
    fault = F.when(is_blank, BLANK).when(seen_before, DUPLICATE).when(is_cut, TRUNCATED).otherwise(SOUND)
    return 4 * kind + fault


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns), strict=True) for batch in batches)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    def batch() -> pa.RecordBatch:
        columns = [pa.array(c, kind) for c, kind in zip(zip(*held, strict=True), schema.types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, schema=schema)

    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += len(row[-1])
        if len(held) == BATCH_ROWS or chars > BATCH_CHARS:
            yield batch()
            held, chars = [], 0
    if held:
        yield batch()


def _arrow(ddl: str) -> pa.Schema:
    types = {"bigint": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (column.split() for column in ddl.split(", "))])


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): its faults and its best repair.

    A turn is blank if its text is null or white space only, a duplicate if
    role and text came before, truncated if the text doesn't end in ``.``,
    ``!`` or ``?``; the first of these counts. ``gaps`` is the number of
    missing turn numbers, ``illegal`` that of neighbours in a wrong order.
    ``audit`` lists the edits: blank and duplicate turns are deleted (cost 4),
    others kept (0), deleted (4) or given another role (3), empty turns are
    inserted (3), and a truncated turn that stays costs 3 more.

    Turns without a number come first. Turns with equal numbers are ordered by
    role. A null role is an unknown one, rows without a conv_id make up one
    conversation, an empty table gives no rows, and other columns are ignored.
    Only a few bytes of each turn are shuffled.
    """
    row = _prepared(turns).select(
        "conv_id", "turn", "role", "digest", (F.btrim("text", F.lit(SPACES)) == "").alias("is_blank"),
        (~F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)).isin(".", "!", "?")).alias("is_cut"))
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    marked = row.repartition("conv_id").withColumn("seen_before", F.row_number().over(same) > 1)
    codes = _in_order(marked, last=["seen_before"]).select(
        "conv_id", "turn", _code(F.col("seen_before"), F.col("is_blank"), F.col("is_cut"), F.col("role")).alias("code"))

    def plans(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            codes, first, last, numbers = bytearray(), None, None, 0
            for _, turn, code in rows:
                codes.append(code)
                if turn is not None and turn != last:
                    first, last, numbers = turn if first is None else first, turn, numbers + 1
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *(_examine if len(codes) <= SHORT else _examine.__wrapped__)(bytes(codes))

    return codes.mapInArrow(lambda batches: _batches(plans(batches), _arrow(PLAN)), PLAN)


def repair_conversations(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of ``turns`` after the edits of ``plans`` (see ``plan_repairs``).

    One row per turn that stays or is inserted, with its new ``place`` from 0
    and the ``edit`` that it went through. A conversation's rows come in order,
    in one partition. One whose turns are all deleted has no rows.
    """
    rows = _prepared(turns).withColumns({"audit": F.lit(None).cast("string"), "is_turn": F.lit(1)})
    edits = plans.select("conv_id", "audit").withColumn("is_turn", F.lit(0))
    both = _in_order(rows.unionByName(edits, allowMissingColumns=True).repartition("conv_id"), first=["is_turn"])
    names = {"u": "user", "a": "assistant"}

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, found in groupby(_rows(batches), itemgetter(0)):
            audit, place, stack = next(found)[1], 0, ""
            for edit in audit:
                _, _, role, text = (None, None, "", "") if edit == "I" else next(found)
                if edit == "D":
                    continue
                if edit != "K":
                    role = names[_next_role(stack)]
                stack = _shift(stack, role[:1])
                yield conv_id, place, edit, role, text
                place += 1

    return both.select("conv_id", "audit", "role", "text").mapInArrow(
        lambda batches: _batches(repaired(batches), _arrow(REPAIRED)), REPAIRED)


def transcript_hashes(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and ``repaired_sha256``, the hash of a conversation's lines ``role:text``.

    Takes the rows as ``repair_conversations`` returns them, in their order.
    """
    def hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), itemgetter(0)):
            digest, between = hashlib.sha256(), ""
            for _, role, text in rows:
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv_id, digest.hexdigest()

    schema = "conv_id bigint, repaired_sha256 string"
    return repaired.select("conv_id", "role", "text").mapInArrow(
        lambda batches: _batches(hashes(batches), _arrow(schema)), schema)
