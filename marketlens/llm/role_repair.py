"""Repair of conversations whose turns don't follow each other as they should.

A sound conversation is empty, or a system turn that may be missing and then pairs of a user's
and an assistant's turn. The parser reads a conversation as generalised LR parsers do: all
edits that may lead to a sound one are followed at once, on a graph-structured stack. Turns may
be kept, given another role or deleted, and empty ones inserted, each at a cost. After each
turn, stacks with an equal top are merged into the cheapest; among equally cheap ones, the
alphabetically least list of edits stays. What lies below a top never changes what may follow,
so there are at most four tops and a turn takes constant time.

Long conversations are cut into blocks. A block is parsed from each top that may lie before it,
and one task then joins the few results of the blocks of a conversation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.staging import prepare_python, stage
from marketlens.llm.text import SPACES, whole
from marketlens.llm.turns import in_slices, running

# The top of the stack after each role that may follow a top; a pair leaves "a" on top.
SHIFTS = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
ACCEPTED = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
EDITS = {"K": "Keep", "R": "Rerole", "D": "Delete", "I": "Insert"}
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
# A block has about this many bytes at most, each turn counting at least 256.
BLOCK_BYTES = 1 << 20

# What a parsed block tells of itself, and of one way through it from the top above it.
_PARSED = ("conv_id long, block long, size long, initials string, illegal long, above string, top string, "
           "cost long, audit string")
_EDITS = "conv_id long, block long, above string, edits string, cost long, audit string, illegal long"
_REPAIRED = "conv_id long, place long, edit string, role string, text string"

Tops = dict[str, tuple[int, str]]


def _keep_cheapest(tops: Tops, top: str, cost: int, audit: str) -> bool:
    if top in tops and tops[top] <= (cost, audit):
        return False
    tops[top] = (cost, audit)
    return True


def with_inserts(tops: Tops) -> Tops:
    """``tops`` and all that inserting turns makes of them."""
    open_ = list(tops)
    while open_:
        top = open_.pop()
        cost, audit = tops[top]
        for role in ROLES:
            after = SHIFTS.get((top, role))
            if after and _keep_cheapest(tops, after, cost + INSERT, audit + "I"):
                open_.append(after)
    return tops


def parse(initials: str, faults: str, tops: Tops) -> Tops:
    """The stack tops after turns with these role initials and faults, each with its cheapest edits."""
    for initial, fault in zip(initials, faults):
        after: Tops = {}
        for top, (cost, audit) in tops.items():
            _keep_cheapest(after, top, cost + DELETE, audit + "D")
            if fault in "bd":
                continue
            stays = cost + (TRUNCATED if fault == "t" else 0)
            if (top, initial) in SHIFTS:
                _keep_cheapest(after, SHIFTS[top, initial], stays, audit + "K")
            for role in ROLES:
                if role != initial and (top, role) in SHIFTS:
                    _keep_cheapest(after, SHIFTS[top, role], stays + REROLE, audit + "R")
        tops = with_inserts(after)
    return tops


@lru_cache(maxsize=100_000)
def _parse_first(initials: str, faults: str) -> list[tuple[str, int, str]]:
    return [(top, *best) for top, best in parse(initials, faults, with_inserts({"": (0, "")})).items()]


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(values, kinds[kind]) for values, (_, kind) in zip(zip(*rows), fields)],
                                      names=[name for name, _ in fields])


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterator[tuple], schema: str, size: int = 1000) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, size)):
        yield _batch(part, schema)


def _illegal(initials: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, pairwise(initials)))


def _parse_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each block's tops; those of a later block for every top above which it may begin."""
    def ways() -> Iterator[tuple]:
        for conv_id, block, first, initials, faults in _rows(batches):
            known = (conv_id, block, len(initials), initials[0] + initials[-1], _illegal(initials))
            if first:
                yield from ((*known, "", *found) for found in _parse_first(initials, faults))
            else:
                for above in ("", "s", "u", "a"):
                    yield from ((*known, above, top, *best) for top, best in parse(initials, faults, {above: (0, "")}).items())
    return _batches(ways(), _PARSED)


def _join_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cheapest edits of each conversation, dealt out to its blocks."""
    def edits() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=itemgetter(0)):
            # Each top with its cheapest edits and the tops that these had above each block.
            tops, sizes, illegal, last = {"": (0, "", ())}, [], 0, ""
            for block, ways in groupby(rows, key=itemgetter(1)):
                after: dict[str, tuple[int, str, tuple[str, ...]]] = {}
                for _, _, size, ends, inside, above, top, cost, audit in ways:
                    if above in tops:
                        before = tops[above]
                        way = (before[0] + cost, before[1] + audit, (*before[2], above))
                        after[top] = min(after.get(top, way), way)
                illegal += inside + (_illegal(last + ends[0]) if last else 0)
                tops, last = after, ends[1]
                sizes.append((block, size))
            cost, audit, above = min(tops[top] for top in ACCEPTED if top in tops)
            start = 0
            for (block, size), top in zip(sizes, above):
                stop = start
                while stop < len(audit) and (size or audit[stop] == "I"):
                    size -= audit[stop] != "I"
                    stop += 1
                whole_audit = (cost, audit, illegal) if start == 0 else (None, None, None)
                yield conv_id, block, top, audit[start:stop], *whole_audit
                start = stop
    return _batches(edits(), _EDITS)


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of each block after its edits, deleted ones included."""
    def turns() -> Iterator[tuple]:
        for conv_id, block, top, edits, old in _rows(batches):
            waiting = iter(old)
            for place, edit in enumerate(edits):
                turn = {"role": "", "text": ""} if edit == "I" else next(waiting)
                role = turn["role"]
                if edit in "IR":
                    # After a top, only one of the two roles can follow.
                    initial = next(r for r in ROLES if (top, r) in SHIFTS)
                    role, top = ROLES[initial], SHIFTS[top, initial]
                elif edit == "K":
                    top = SHIFTS[top, role[0]]
                yield conv_id, (block << 24) + place, EDITS[edit], role, turn["text"]
    return _batches(turns(), _REPAIRED)


def _faulty_turns(turns: DataFrame) -> DataFrame:
    """Each turn with its place, block, role initial and first fault."""
    order = ["turn", "role", "text"]
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"), whole("role").alias("role"), whole("text").alias("text"))
    size = F.greatest(F.octet_length("text"), F.lit(256)).cast("long")
    placed = stage(running(in_slices(rows, "conv_id", order), "conv_id", order,
                           {"place": F.lit(1).cast("long"), "bytes": size}), "placed-turns")
    same = {"_role": F.col("role"), "_a": F.xxhash64("text"), "_b": F.xxhash64(F.lit(1), "text")}
    repeated = (placed.select("conv_id", "place", *(v.alias(k) for k, v in same.items())).groupBy("conv_id", *same)
                .agg(F.min("place").alias("first_place"), F.count("*").alias("n")).where("n > 1").drop("n"))
    last = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(last == "", "b").when(F.col("place") > F.col("first_place"), "d")
             .when(~last.isin(".", "!", "?"), "t").otherwise("-"))
    initial = F.left("role", F.lit(1))
    return placed.withColumns(same).join(repeated, ["conv_id", *same], "left").select(
        "conv_id", "turn", "place", F.floor((F.col("bytes") - size) / BLOCK_BYTES).alias("block"), "role", "text",
        fault.alias("fault"), F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("initial"))


def repair_roles(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A report for each conversation of ``turns``, and the turns after their repair.

    ``turns`` has ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; other columns
    are ignored. Turns are taken by ``turn``, null first, then by role and text; a null role or
    text is empty. Rows without an id belong to no conversation. An empty table gives two.

    The first fault of a turn counts: ``blank`` text, ``duplicate`` of an earlier turn's role and
    text, or ``truncated``, without a closing mark. Blank and duplicate turns are deleted;
    truncated ones may stay at a cost. The report holds ``conv_id``, the number of each fault, of
    missing turn numbers (``gaps``) and of neighbours in an ``illegal`` order, and the ``cost``
    and the ``audit`` of the edits: their initials, in order.

    The repaired turns have ``conv_id``, ``place`` (their order), ``edit``, ``role`` and ``text``;
    those with the edit Delete are gone from the conversation.
    """
    prepare_python(turns.sparkSession)
    rows = stage(_faulty_turns(turns), "faulty-turns")
    in_order = lambda column: F.transform(F.col("turns"), lambda t: t[column])
    blocks = stage(rows.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list(F.struct("place", "initial", "fault", "role", "text"))).alias("turns")).select(
            "conv_id", "block", (F.col("turns")[0]["place"] == 1).alias("first"),
            F.array_join(in_order("initial"), "").alias("initials"), F.array_join(in_order("fault"), "").alias("faults"),
            F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")),
        "turn-blocks")
    parsed = blocks.drop("turns").mapInArrow(_parse_blocks, _PARSED)
    edits = stage(parsed.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(_join_blocks, _EDITS),
                  "edits")
    faults = rows.groupBy("conv_id").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"),
        *(F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")))
    report = faults.fillna(0, ["gaps"]).join(edits.where("audit is not null"), "conv_id").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    repaired = blocks.join(edits, ["conv_id", "block"]).select("conv_id", "block", "above", "edits", "turns")
    return report, repaired.mapInArrow(_apply, _REPAIRED)
