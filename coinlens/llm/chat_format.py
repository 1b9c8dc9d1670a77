"""Chat data of many layouts as one training format.

A record's layout is recognised by hashes of the nested field paths it has.  The
first layout whose paths are all there selects a mapping, stated as data, from the
record to turns of role and text.  Turns are then written with a template whose
markers can't be mistaken for text, and read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Layout:
    """Records with all of ``fields`` have this layout; ``turns`` is SQL over the
    variant ``record``."""

    name: str
    fields: tuple[str, ...]
    turns: str


def _list(path: str, role: str, text: str) -> str:
    items = f"try_variant_get(record, '$.{path}', 'array<struct<`{role}`: string, `{text}`: string>>')"
    return f"transform({items}, m -> named_struct('role', m.`{role}`, 'text', m.`{text}`))"


def _turn(role: str, path: str) -> str:
    return f"named_struct('role', '{role}', 'text', try_variant_get(record, '$.{path}', 'string'))"


def _pair(prompt: str, answer: str) -> str:
    return f"array({_turn('user', prompt)}, {_turn('assistant', answer)})"


_INSTRUCTION = (
    "array(named_struct('role', 'user', 'text', concat_ws('\\n\\n', try_variant_get(record, '$.instruction', 'string'),"
    f" nullif(try_variant_get(record, '$.input', 'string'), ''))), {_turn('assistant', 'output')})"
)

#: In the order in which they are tried: whole conversations before single pairs.
LAYOUTS = (
    Layout("messages by sender", ("messages[0].from", "messages[0].value"), _list("messages", "from", "value")),
    Layout("messages", ("messages",), _list("messages", "role", "content")),
    Layout(
        "conversations by role",
        ("conversations[0].role", "conversations[0].content"),
        _list("conversations", "role", "content"),
    ),
    Layout("conversations", ("conversations",), _list("conversations", "from", "value")),
    Layout("instruction", ("instruction", "output"), _INSTRUCTION),
    Layout("prompt and response", ("prompt", "response"), _pair("prompt", "response")),
    Layout("prompt and completion", ("prompt", "completion"), _pair("prompt", "completion")),
    Layout("question and answer", ("question", "answer"), _pair("question", "answer")),
    Layout(
        "one turn",
        ("role", "text"),
        "array(named_struct('role', try_variant_get(record, '$.role', 'string'),"
        " 'text', try_variant_get(record, '$.text', 'string')))",
    ),
)
#: Fields beside any layout that hold what the system says first.
SYSTEM_FIELDS = ("system", "system_prompt")

#: Other names of roles in chat data.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def canonical_turns(records: DataFrame, record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """Adds ``layout`` and ``turns`` to rows whose ``record`` is a variant:
    ``try_parse_json(text)`` or ``to_variant_object(struct(...))``; columns of these
    names are replaced.

    ``layout`` is a hash of all field paths known here that the record has.  A layout
    applies if the hash of its own paths among them is that of all its paths; the first
    such one is taken and other fields don't matter.  What SYSTEM_FIELDS hold becomes
    the first turn, unless the turns begin with it.  ``turns`` is null if no layout
    applies or the record isn't valid.  Null roles and texts become empty.
    """
    paths = sorted({path for layout in layouts for path in layout.fields} | {*SYSTEM_FIELDS})

    def hashed(wanted: list[str]) -> Column:
        there = [F.when(F.expr(f"try_variant_get(record, '$.{p}', 'variant') is not null"), p) for p in wanted]
        return F.xxhash64(F.array_join(F.array_compact(F.array(*there)), "|"))

    kept = [f"row.`{name}`" for name in records.columns if name not in ("layout", "turns")]
    rows = records.select(F.struct("*").alias("row"), record.alias("record")).withColumn("layout", hashed(paths))
    turns = F.lit(None).cast(TURNS)
    for layout in reversed(layouts):
        fields = sorted(layout.fields)
        same = hashed(fields) == F.xxhash64(F.lit("|".join(fields)))
        turns = F.when(same, F.expr(layout.turns).cast(TURNS)).otherwise(turns)
    said = [F.expr(f"nullif(try_variant_get(record, '$.{field}', 'string'), '')") for field in SYSTEM_FIELDS]
    system = F.struct(F.lit("system").alias("role"), F.coalesce(*said).alias("text"))
    added = system["text"].isNotNull() & ~F.coalesce(F.get(turns, F.lit(0)) == system, F.lit(False))
    turns = F.when(added, F.concat(F.array(system), turns)).otherwise(turns)
    names = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    clean = F.transform(
        turns,
        lambda t: F.struct(
            F.coalesce(F.try_element_at(names, t["role"]), t["role"], F.lit("")).alias("role"),
            F.coalesce(t["text"], F.lit("")).alias("text"),
        ),
    )
    return rows.select(*kept, "layout", clean.alias("turns"))


START, END = "<|im_start|>", "<|im_end|>"
#: What tokenizers and chat templates read as control strings, cut after the
#: first character: an escaped one has a backslash more there.
CONTROL = r"\||/?s>|/?INST\]|</?SYS>>|bos>|eos>|pad>|unk>|start_of_turn>|end_of_turn>"
ESCAPE = (rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")
UNESCAPE = re.compile(rf"([<\[])\\(\\*)({CONTROL})")


def escaped(text: Column) -> Column:
    """The text without control strings; UNESCAPE restores it."""
    return F.regexp_replace(text, *ESCAPE)


def format_turns(turns: DataFrame) -> DataFrame:
    """Adds ``formatted``, ``loss_start`` and ``loss_chars`` to rows with ``role``
    and ``text``, a turn each.

    The text of a conversation is ``formatted`` of its turns in order.  Loss is
    taken on the ``loss_chars`` code points from ``loss_start`` on (from 0, in
    this turn): the whole text of the assistant's turns, nothing of others.
    """
    role = F.replace(F.replace(escaped(F.col("role")), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
    head, text = F.concat(F.lit(START), role, F.lit("\n")), escaped(F.col("text"))
    answers = F.col("role") == "assistant"
    return turns.withColumns({
        "formatted": F.concat(head, text, F.lit(END + "\n")),
        "loss_start": F.char_length(head),
        "loss_chars": F.when(answers, F.char_length(text)).otherwise(0),
    })


def unescaped(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, text = formatted.removeprefix(START).removesuffix(END + "\n").split("\n", 1)
    return unescaped(role.replace("%0A", "\n").replace("%25", "%")), unescaped(text)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats conversations given as rows of ``conv_id, turn, role, text`` and
    sums up what can be read back from the result.

    Turns go by ``turn``, a null one first, equal ones by role and text.  Rows
    without a ``conv_id`` are one conversation.  A conversation is read turn by
    turn and never held as a whole, so it may be of any length.
    """
    records = conversations.select("conv_id", "turn", "role", "text")
    turns = canonical_turns(records, F.expr("to_variant_object(struct(role, text))"))
    turns = turns.select("conv_id", "turn", F.posexplode("turns").alias("part", "said")).select("*", "said.*")
    formatted = format_turns(turns).select("conv_id", "turn", "part", "role", "text", "formatted", "loss_start", "loss_chars")
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "part", "role", "text")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, done = None, []
        for batch in batches:
            ids = batch["conv_id"].astype("Int64").tolist()
            for conv, text, start, chars in zip(ids, batch["formatted"], batch["loss_start"], batch["loss_chars"]):
                conv = None if pd.isna(conv) else conv
                if current is None or current[0] != conv:
                    done += [current] if current else []
                    current = [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, said = read_turn(text)
                learned = unescaped(text[start : start + chars])
                current[1] += 1
                current[2].update(f"{role}\n{said}\n".encode())
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(text)
            yield _digest_rows(done)
            done = []
        yield _digest_rows([current] if current else [])

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    return ordered.select("conv_id", "formatted", "loss_start", "loss_chars").mapInPandas(digest, schema)


def _digest_rows(done: list[list]) -> pd.DataFrame:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    rows = [[c, n, turns.hexdigest(), chars, loss.hexdigest(), size] for c, n, turns, chars, loss, size in done]
    return pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64"})
