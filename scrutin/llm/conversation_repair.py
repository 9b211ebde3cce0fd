"""Conversation structure repair by weighted interval parsing.

A well-formed conversation is empty, or an optional system turn followed by
user and assistant turns in pairs. Damaged ones are repaired by the cheapest
edits: **K**\\ eep a turn, **R**\\ erole it to user or assistant, **D**\\ elete it,
or **I**\\ nsert an empty turn. Blank and repeated turns must go; a truncated
turn can stay at an extra cost.

The repair grammar is in Chomsky normal form. A symbol names the roles a span
begins and ends with, and ``XY -> XV WY`` is a rule wherever role V may stand
before role W. Each cell of the parse holds, for every symbol, the cheapest
edits of a span, the first in ASCII order among equals; cells of single turns
are closed under insertion. Since every part of a well-formed conversation has
a symbol of its own, one split point of a span gives the same cell as all of
them, so spans are joined in pairs, bottom-up by length: the work grows with
the number of turns and any stretch of a conversation can be parsed alone.

Turns are ordered by number, null first, then by role and text. They are
numbered across the table and parsed in blocks, so that one conversation may
hold any share of the rows. A null role or text counts as one space; turns
without a conversation form one of their own.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.functions.ranking import global_rank

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

# Edits as parsed: an inserted or changed turn also tells its role, user before assistant.
EDITS = {"I": "user", "J": "assistant", "R": "user", "S": "assistant"}
LEGAL = {"su", "ua", "au"}
EMPTY = ""
WHOLE = (EMPTY, "ua", "sa")

# Turns parsed together in one row.
BLOCK_TURNS = 4096
SPACES = " \t\n\x0b\f\r"

# Best edits of a span by symbol: cost and edit letters.
Cell = dict[str, tuple[int, str]]


def join_spans(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans."""
    out: Cell = {}
    for a, (cost_a, edits_a) in left.items():
        for b, (cost_b, edits_b) in right.items():
            if a and b and a[1] + b[0] not in LEGAL:
                continue
            symbol = a[0] + b[1] if a and b else a or b
            found = (cost_a + cost_b, edits_a + edits_b)
            if symbol not in out or found < out[symbol]:
                out[symbol] = found
    return out


# What insertion alone can make.
INSERTED: Cell = {EMPTY: (0, ""), "uu": (INSERT, "I"), "aa": (INSERT, "J"), "ua": (2 * INSERT, "IJ"), "au": (2 * INSERT, "JI")}


def turn_cell(role: str, state: str) -> Cell:
    """The cell of one turn: its role's initial (``o``: no known role) and ``.`` sound, ``t`` truncated or ``x`` to delete."""
    own: Cell = {EMPTY: (DELETE, "D")}
    if state != "x":
        extra = TRUNCATED if state == "t" else 0
        own |= {"uu": (REROLE + extra, "R"), "aa": (REROLE + extra, "S")}
        if role != "o":
            own[role + role] = (extra, "K")
    return join_spans(join_spans(INSERTED, own), INSERTED)


def parse(turns: str) -> Cell:
    """The cell of a stretch of turns, given as two letters each."""
    spans = [turn_cell(turns[i], turns[i + 1]) for i in range(0, len(turns), 2)]
    return join_all(spans)


def join_all(spans: list[Cell]) -> Cell:
    while len(spans) > 1:
        spans = [join_spans(*spans[i : i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0]


def illegal_steps(roles: str) -> int:
    return sum(roles[i : i + 2] not in LEGAL for i in range(len(roles) - 1))


BLOCK = "struct<roles:string,illegal:bigint,cells:array<struct<symbol:string,cost:bigint,edits:string>>>"
REPAIR = "struct<illegal:bigint,cost:bigint,edits:array<string>>"


def parse_blocks(turns: pd.Series) -> pd.DataFrame:
    """Cell of each block, with its outer roles and the illegal steps inside."""
    rows = []
    # Many conversations have the same faults in the same places.
    known = functools.lru_cache(maxsize=10_000)(parse)
    for t in turns:
        roles = t[::2]
        cells = [{"symbol": s, "cost": c, "edits": e} for s, (c, e) in known(t).items()]
        rows.append((roles[0] + roles[-1], illegal_steps(roles), cells))
    return pd.DataFrame(rows, columns=["roles", "illegal", "cells"])


def join_blocks(blocks: pd.Series) -> pd.DataFrame:
    """Cheapest repair of each conversation from its blocks in order, cut into the edits of each block."""
    rows = []
    for parts in blocks:
        whole = join_all([{c["symbol"]: (c["cost"], c["edits"]) for c in p["cells"]} for p in parts])
        cost, edits = min(whole[s] for s in WHOLE if s in whole)
        between = sum(a["roles"][1] + b["roles"][0] not in LEGAL for a, b in zip(parts, parts[1:]))
        rows.append((sum(p["illegal"] for p in parts) + between, cost, cut_edits(edits, [p["size"] for p in parts])))
    return pd.DataFrame(rows, columns=["illegal", "cost", "edits"])


def cut_edits(edits: str, sizes: list[int]) -> list[str]:
    """Parts of ``edits`` for so many turns each; insertions go with the turn after them, at the end with the last."""
    own = np.flatnonzero(~np.isin(np.frombuffer(edits.encode(), dtype=np.uint8), [ord("I"), ord("J")]))
    ends = (own[np.cumsum(sizes) - 1] + 1).tolist()
    ends[-1] = len(edits)
    return [edits[a:b] for a, b in zip([0, *ends], ends)]


def _faults(rows: DataFrame) -> DataFrame:
    """Add ``_fault``: the first fault of each turn (blank, duplicate, truncated) or null."""
    # The first place of every text of a role; no group of repeated texts is gathered.
    said = ["_conv", "_role", "_digest"]
    first = rows.groupBy(*said).agg(F.min("_place").alias("_place")).select("_place", F.lit(True).alias("_new"))
    last = F.right(F.rtrim("_text", F.lit(SPACES)), F.lit(1))
    fault = (
        F.when(last == "", "blank")
        .when(F.col("_new").isNull(), "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated")
    )
    return rows.join(first, "_place", "left").withColumn("_fault", fault).drop("_new", "_digest")


def find_repairs(df: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """The cheapest repair of every conversation, as two tables.

    The first has a row per conversation: its id, ``gaps`` (numbers missing
    between its turns), the turns that are ``blank``, ``duplicate`` or
    ``truncated``, the ``illegal`` steps from role to role, and the ``cost``
    and ``audit`` (edit letters) of the repair. The second holds the repaired
    turns: the conversation's id, ``place`` and ``step`` to order them by,
    ``role`` and ``text``. An empty table gives two empty ones.
    """
    as_text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = df.select(F.col(conversation).alias("_conv"), F.col(turn).alias("_turn"), as_text(role).alias("_role"), as_text(text).alias("_text"))
    rows = global_rank(rows, ["_conv", "_turn", "_role", "_text"], "_place").withColumn("_digest", F.sha2("_text", 256))
    rows = _faults(rows).withColumn("_block", F.floor(F.col("_place") / BLOCK_TURNS)).checkpoint()

    initial = F.left("_role", F.lit(1))
    letter = F.concat(
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o"),
        F.when(F.col("_fault").isNull(), ".").when(F.col("_fault") == "truncated", "t").otherwise("x"),
    )
    turns = F.array_sort(F.collect_list(F.struct("_place", letter.alias("letter"))))
    blocks = rows.groupBy("_conv", "_block").agg(turns.alias("_turns"), F.min("_place").alias("_start"))
    blocks = blocks.select("_conv", "_block", "_start", F.size("_turns").alias("size"), F.pandas_udf(parse_blocks, BLOCK)(F.array_join("_turns.letter", "")).alias("p"))
    part = F.struct("_block", "_start", "size", "p.roles", "p.illegal", "p.cells")
    found = blocks.groupBy("_conv").agg(F.array_sort(F.collect_list(part)).alias("_parts")).select("_conv", "_parts", F.pandas_udf(join_blocks, REPAIR)("_parts").alias("r")).checkpoint()

    count = lambda fault: F.count_if(F.coalesce(F.col("_fault") == fault, F.lit(False))).alias(fault)
    span = F.max("_turn") - F.min("_turn") + 1 - F.count_distinct("_turn")
    counts = rows.groupBy("_conv").agg(F.coalesce(span, F.lit(0)).cast("bigint").alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    audit = F.translate(F.array_join("r.edits", ""), "JS", "IR")
    repairs = counts.join(found.withColumnRenamed("_conv", "_found"), F.col("_conv").eqNullSafe(F.col("_found")))
    repairs = repairs.select(F.col("_conv").alias(conversation), "gaps", "blank", "duplicate", "truncated", "r.illegal", "r.cost", audit.alias("audit"))

    edits = found.select("_parts", F.explode(F.arrays_zip(F.col("_parts._start").alias("start"), F.col("r.edits").alias("edits"))).alias("e"))
    return repairs, _repaired(rows, edits.select("e.start", "e.edits")).withColumnRenamed("_conv", conversation)


def _repaired(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Turns after their edits: every turn becomes none, one or more."""
    own = F.regexp_extract_all("edits", F.lit("[IJ]*[DKRS](?:[IJ]+$)?"), F.lit(0))
    steps = edits.select(F.posexplode(own).alias("_at", "_edit"), "start").select((F.col("start") + F.col("_at")).alias("_place"), "_edit")
    steps = rows.select("_conv", "_place", "_role", "_text").join(steps, "_place").select("*", F.posexplode(F.split("_edit", "")).alias("step", "_one"))
    role = F.when(F.col("_one") == "K", F.col("_role")).when(F.col("_one").isin("I", "R"), "user").otherwise("assistant")
    text = F.when(F.col("_one").isin("I", "J"), "").otherwise(F.col("_text"))
    return steps.where("_one NOT IN ('', 'D')").select("_conv", F.col("_place").alias("place"), "step", role.alias("role"), text.alias("text"))


def conversation_digests(turns: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``<conversation>, sha256`` of each conversation's turns as ``role:text``, joined by newlines.

    Turns are read in order and hashed as they come, so a conversation of any
    length needs no more memory than one batch.
    """
    lines = turns.select(F.col(conversation).alias("id"), F.concat("role", F.lit(":"), "text").alias("line"), "place", "step")
    lines = lines.repartition("id").sortWithinPartitions("id", "place", "step").select("id", "line")
    kind = lines.schema["id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for id, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is None or id != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = id, hashlib.sha256(line.encode())
                else:
                    state.update(b"\n" + line.encode())
            yield as_batch(done, batch.schema.field(0).type)
        if state is not None:
            yield as_batch([(now, state.hexdigest())], batch.schema.field(0).type)

    return lines.mapInArrow(digest, f"id {kind}, sha256 string").withColumnRenamed("id", conversation)


def as_batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], type=kind), pa.array([r[1] for r in rows], type=pa.string())], ["id", "sha256"])
