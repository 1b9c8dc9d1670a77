"""Repairing the structure of conversations with the fewest edits.

A conversation should be an optional system turn, then user and assistant turns in
alternation, none of them blank or repeated.  Turns are numbered and cut into runs of
RUN turns.  Each run is solved by itself for every state it may begin and end in
(turn_auction.py).  Going over the runs from the last to the first settles which end
is cheapest, going back which edits apply.  So a conversation of any length is spread
over many tasks, and what one task carries along is a few numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlens.functions.numbering import group_positions
from coinlens.llm import turn_auction as auction
from coinlens.llm.ranges import key_or_smallest
from coinlens.llm.store import saved

#: Turns solved at once.
RUN = 64

_SPACE = " \t\n\v\f\r"


def _arrow(function: Callable[[dict], dict], names: pa.Schema) -> Callable:
    """Applies ``function`` to each row."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist([function(row) for row in batch.to_pylist()], names)

    return apply


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Distinct turns with ``position`` in their conversation, ``repeats`` (how often
    the very same row is there), ``fault`` and ``initial``.

    A turn's first fault counts: ``blank`` (white space or nothing), ``duplicate``
    (role and text were there before) or ``truncated`` (doesn't end in . ! or ?).
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    rows = rows.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("repeats"))
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    last = F.right(F.rtrim("text", F.lit(_SPACE)), F.lit(1))
    fault = (
        F.when(last == "", "blank").when(F.row_number().over(said) > 1, "duplicate").when(~last.isin(*".!?"), "truncated")
    )
    first = F.left("role", F.lit(1))
    rows = rows.withColumns({
        "fault": fault,
        "initial": F.when(first.isin("s", "u", "a"), first).otherwise("x"),
        "_order": key_or_smallest("turn"),
    })
    rows = saved(rows, "distinct-turns")
    return group_positions(rows, ["conv_id"], "_order", ["role", "text"]).drop("_order")


def _runs(turns: DataFrame) -> DataFrame:
    """``conv_id, run, roles, faults, repeated``: a letter per turn."""
    mark = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "d").otherwise("-")
    turn = F.struct("position", "initial", mark.alias("mark"), (F.col("repeats") - 1).alias("more"))
    runs = turns.groupBy("conv_id", F.floor((F.col("position") - 1) / RUN).alias("run"))
    runs = runs.agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return runs.select(
        "conv_id", "run", F.array_join("turns.initial", "").alias("roles"), F.array_join("turns.mark", "").alias("faults"),
        F.col("turns.more").alias("repeated"),
    )


_KEY = [("conv_id", pa.int64()), ("run", pa.int64())]
_WAY = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])
_WAYS = "conv_id long, run long, roles string, illegal long, ways array<struct<start: int, end: int, cost: long, edits: string>>"
_WAYS_ARROW = pa.schema([*_KEY, ("roles", pa.string()), ("illegal", pa.int64()), ("ways", pa.list_(_WAY))])


def _solved(run: dict) -> dict:
    """All ways through a run, and its neighbours whose roles don't fit."""
    roles = run["roles"]
    starts = (auction.START,) if run["run"] == 0 else tuple(range(4))
    costs = auction.cheapest_edits(roles, run["faults"], starts)
    ways = [
        {"start": start, "end": end, "cost": way[0], "edits": way[1]}
        for start, row in zip(starts, costs) for end, way in enumerate(row) if way
    ]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])) + sum(run["repeated"])
    return {"conv_id": run["conv_id"], "run": run["run"], "roles": roles, "illegal": illegal, "ways": ways}


def _carried(runs: DataFrame, order: Column, step: Callable, names: pa.Schema, schema: str) -> DataFrame:
    """Goes over each conversation's runs in order; ``step(row, state)`` returns the
    new row and what to carry on, which is None at first."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = object(), None
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                out, state = step(row, state if row["conv_id"] == last else None)
                last = row["conv_id"]
                rows.append(out)
            yield pa.RecordBatch.from_pylist(rows, names)

    return runs.repartition("conv_id").sortWithinPartitions("conv_id", order).mapInArrow(walk, schema)


def _cheapest_end(row: dict, rest: list[float] | None) -> tuple[dict, list[float]]:
    """From the last run to the first: leaves one way for each start."""
    close = [""] * 4
    if rest is None:
        close = ["I" * n for n in auction.TO_CLOSE]
        rest = [auction.INSERT * n for n in auction.TO_CLOSE]
    best: dict = {}
    for way in row["ways"]:
        found = (way["cost"] + rest[way["end"]], way["edits"] + close[way["end"]], way["end"])
        best[way["start"]] = min(best.get(way["start"], found), found)
    ways = [{"start": s, "end": end, "cost": cost, "edits": edits} for s, (cost, edits, end) in best.items()]
    return row | {"ways": ways}, [best[s][0] if s in best else float("inf") for s in range(4)]


_PATH = "conv_id long, run long, roles string, illegal long, start int, edits string"
_PATH_ARROW = pa.schema(
    [*_KEY, ("roles", pa.string()), ("illegal", pa.int64()), ("start", pa.int32()), ("edits", pa.string())]
)


def _chosen(row: dict, state: tuple[int, str] | None) -> tuple[dict, tuple[int, str]]:
    """From the first run to the last: the way that goes on from the run before."""
    start, before = state or (auction.START, "")
    way = next(way for way in row["ways"] if way["start"] == start)
    illegal = row["illegal"] + (before != "" and before + row["roles"][0] not in ("su", "ua", "au"))
    return row | {"start": start, "edits": way["edits"], "illegal": illegal}, (way["end"], row["roles"][-1])


def _single_edits(path: dict, run_size: int) -> list[dict]:
    """The edits of a run one by one, with the new role of inserted and changed turns."""
    state, place, rows = path["start"], 0, []
    for number, letter in enumerate(path["edits"]):
        role = None
        if letter in "IR":
            state = auction.ASSISTANT if state == auction.USER else auction.USER
            role = "user" if state == auction.USER else "assistant"
        elif letter == "K":
            state = auction.KEEPS[path["roles"][place], state]
        used = letter != "I"
        place += used
        position = path["run"] * run_size + place if used else None
        rows.append({"number": number, "edit": letter, "new_role": role, "position": position})
    return rows


def repair_paths(turns: DataFrame) -> DataFrame:
    """``conv_id, run, roles, illegal, start, edits``: the cheapest edits of each run of
    ``numbered_turns``, and how many neighbours have roles that don't follow each other."""
    solved = saved(_runs(turns).mapInArrow(_arrow(_solved, _WAYS_ARROW), _WAYS), "turn-runs")
    ended = _carried(solved, F.desc("run"), _cheapest_end, _WAYS_ARROW, _WAYS)
    return saved(_carried(ended, F.asc("run"), _chosen, _PATH_ARROW, _PATH), "turn-paths")


def edited_turns(turns: DataFrame, paths: DataFrame) -> DataFrame:
    """``conv_id, run, number, edit, role, text, cost, repeats``: every edit in order
    (Keep, Rerole, Delete, Insert).  Deleted turns have no text here."""
    fields = [("number", pa.int32()), ("edit", pa.string()), ("new_role", pa.string()), ("position", pa.int64())]
    names = pa.schema([*_KEY, ("edits", pa.list_(pa.struct(fields)))])
    schema = "conv_id long, run long, edits array<struct<number: int, edit: string, new_role: string, position: long>>"
    run_size = RUN
    listed = _arrow(lambda row: {k: row[k] for k in ("conv_id", "run")} | {"edits": _single_edits(row, run_size)}, names)
    edits = paths.mapInArrow(listed, schema).select("conv_id", "run", F.inline("edits")).alias("e")
    same = F.col("e.conv_id").eqNullSafe(F.col("t.conv_id")) & (F.col("e.position") == F.col("t.position"))
    kept, repeats = F.col("edit") != "D", F.coalesce("t.repeats", F.lit(1))
    price = F.create_map(*[F.lit(x) for x in ("K", 0, "R", auction.REROLE, "D", auction.DELETE, "I", auction.INSERT)])
    unfinished = F.when(kept & (F.col("t.fault") == "truncated"), auction.TRUNCATED).otherwise(0)
    return edits.join(turns.alias("t"), same, "left").select(
        "e.conv_id",
        "run",
        "number",
        "edit",
        F.when(kept, F.coalesce("new_role", "t.role")).alias("role"),
        F.when(kept, F.coalesce("t.text", F.lit(""))).alias("text"),
        (price[F.col("edit")] + unfinished + auction.DELETE * (repeats - 1)).cast("long").alias("cost"),
        repeats.alias("repeats"),
    )


def repair_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text``: all conversations repaired, turns numbered from 0.

    Rows of ``conversations`` (``conv_id, turn, role, text``) go by ``turn``, null first,
    equal ones by role and text.  Keeping a turn is free, giving it the role of user or
    assistant costs 1, deleting it 2, inserting an empty one 5, and leaving a truncated
    one 5 more; blank and repeated turns have to go.  Of equally cheap repairs the one
    whose edits come first by letter is taken.  A null role or text is an empty one; a
    role that begins with none of s, u and a fits nowhere.  Rows without ``conv_id`` are
    one conversation.  One of which nothing is left has no rows.
    """
    turns = saved(numbered_turns(conversations), "numbered-turns")
    kept = edited_turns(turns, repair_paths(turns)).filter("edit <> 'D'")
    kept = kept.withColumn("_order", F.col("run")).withColumn("_number", F.col("number"))
    placed = group_positions(kept, ["conv_id"], "_order", ["_number"], name="place")
    return placed.select("conv_id", (F.col("place") - 1).alias("turn"), "role", "text")


def repair_report(conversations: DataFrame) -> DataFrame:
    """Per conversation with any rows: ``gaps`` in its turn numbers, ``blank, duplicate,
    truncated`` turns, ``illegal`` neighbours, the ``cost`` of the repair, ``audit`` (the
    letters of all edits in order) and a hash of the repaired turns (``role:text``, a
    line each).  See repair_turns.  Texts are hashed as they pass, never held together.
    """
    turns = saved(numbered_turns(conversations), "numbered-turns")
    paths = repair_paths(turns)
    again = F.when(F.col("fault") == "blank", 0).when(F.col("fault") == "duplicate", F.col("repeats")).otherwise(F.col("repeats") - 1)
    faults = turns.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        F.sum(F.when(F.col("fault") == "blank", F.col("repeats")).otherwise(0)).alias("blank"),
        F.sum(again).alias("duplicate"),
        F.count_if(F.col("fault") == "truncated").alias("truncated"),
    )
    illegal = paths.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))
    edits = edited_turns(turns, paths).repartition("conv_id").sortWithinPartitions("conv_id", "run", "number")
    hashed = edits.mapInArrow(_digests, "conv_id long, cost long, audit string, repaired_sha256 string")
    found = faults.alias("f")
    for name, part in (("i", illegal), ("h", hashed)):
        found = found.join(part.alias(name), F.col("f.conv_id").eqNullSafe(F.col(f"{name}.conv_id")))
    return found.select("f.*", "illegal", "cost", "audit", "repaired_sha256")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "cost", "audit", "repaired_sha256"]
    types = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.string(), pa.string()])))

    def row(conv, cost, audit, digest, _) -> dict:
        return dict(zip(names, [conv, cost, "".join(audit), digest.hexdigest()]))

    current = None
    for batch in batches:
        done = []
        for edit in batch.to_pylist():
            if current is None or current[0] != edit["conv_id"]:
                done += [row(*current)] if current else []
                current = [edit["conv_id"], 0, [], hashlib.sha256(), ""]
            current[1] += edit["cost"]
            current[2].append(edit["edit"] + "D" * (edit["repeats"] - 1))
            if edit["edit"] != "D":
                current[3].update(f"{current[4]}{edit['role']}:{edit['text']}".encode())
                current[4] = "\n"
        yield pa.RecordBatch.from_pylist(done, types)
    yield pa.RecordBatch.from_pylist([row(*current)] if current else [], types)
