"""Conversations with damaged turns: what is wrong with each, and the cheapest repair.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Its roles spell ``sua``, ``uaua`` and so on. A repair
keeps turns, gives them another role, deletes them or inserts empty ones; the turns are
aligned with the target string of every length that can still win, by the edit distance of
Wagner and Fischer. The cheapest alignment so far bounds how far another may stray from the
diagonal (Ukkonen's band) and which lengths are worth trying. Of equally cheap repairs the
one whose edits spell the smallest string counts.

All turns are sorted once and cut into pieces of at most PIECE different turns. Each piece
is aligned for every role that may come before it, so a conversation of any length spreads
over many tasks, and only the costs and edits of its pieces meet to choose the way through.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fareflow.llm.common import stored

PIECE = 32
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
BLANKS = " \t\n\x0b\x0c\r"
ROLES = {"u": "user", "a": "assistant"}
NEVER = float("inf")
Ways = dict[str, tuple[int, str]]


def _least(turns: int, letters: int) -> int:
    """The lowest cost of aligning so many turns with so many letters."""
    return DELETE * (turns - letters) if turns > letters else INSERT * (letters - turns)


def align(kinds: str, target: str, limit: float = NEVER) -> tuple[float, str]:
    """Cost and edits (K, R, D, I) of the cheapest alignment that costs at most ``limit``.

    ``kinds`` has one letter per turn: its role's initial, or ``o`` for any other role; a capital
    marks a truncated turn. Nothing is inserted after the last turn.
    """
    n, size = len(kinds), len(target)
    rest = [[NEVER] * (size + 2) for _ in range(n + 2)]  # from turn i and letter j to the end
    rest[n][size] = 0

    def steps(i: int, j: int) -> Iterator[tuple[str, float, int, int]]:
        yield "D", DELETE + rest[i + 1][j], i + 1, j
        if j < size:
            if target[j] != "s":
                yield "I", INSERT + rest[i][j + 1], i, j + 1
            kind = kinds[i]
            extra = TRUNCATED if kind.isupper() else 0
            if kind.lower() == target[j]:
                yield "K", extra + rest[i + 1][j + 1], i + 1, j + 1
            elif target[j] != "s":
                yield "R", REROLE + extra + rest[i + 1][j + 1], i + 1, j + 1

    for i in range(n - 1, -1, -1):
        for j in range(size, -1, -1):
            if _least(i, j) + _least(n - i, size - j) <= limit:
                rest[i][j] = min(cost for _, cost, _, _ in steps(i, j))
    cost, edits, i, j = rest[0][0], [], 0, 0
    if cost < NEVER:
        while i < n:
            here = rest[i][j]
            name, _, i, j = min((step for step in steps(i, j) if step[1] == here), key=lambda step: step[0])
            edits.append(name)
    return cost, "".join(edits)


@lru_cache(maxsize=1 << 16)
def alignments(kinds: str, opening: str) -> Ways:
    """The best (cost, edits) for each last letter, over all lengths of the target that opens with ``opening``."""
    n = len(kinds)
    text = {"s": "s" + "ua" * n, "u": "ua" * (n + 1), "a": "au" * (n + 1)}[opening]
    best: Ways = {}
    for size in sorted(range(1, len(text) + 1), key=lambda size: (abs(size - n), size)):
        target = text[:size]
        incumbent = best.get(target[-1], (NEVER, ""))
        if _least(n, size) <= incumbent[0]:
            found = align(kinds, target, incumbent[0])
            if found[0] < NEVER:
                best[target[-1]] = min(incumbent, found)
    return best


def ways_through(kinds: str, state: str) -> Ways:
    """The best (cost, edits) of a piece by the last role after it; ``state`` is the last role before it, "" for none.

    A turn of the kind ``x`` has to be deleted.
    """
    free = kinds.replace("x", "")
    ways = {state: (DELETE * len(free), "D" * len(free))}
    for opening in {"": "us", "s": "u", "a": "u", "u": "a"}[state]:
        for last, found in alignments(free, opening).items():
            ways[last] = min(ways.get(last, found), found)
    return {last: (cost + DELETE * (len(kinds) - len(free)), _with_deletions(kinds, edits))
            for last, (cost, edits) in ways.items()}


def _with_deletions(kinds: str, edits: str) -> str:
    """``edits`` with a D for every turn that has to go, before anything inserted there."""
    whole, at = [], 0
    for kind in kinds:
        if kind == "x":
            whole.append("D")
            continue
        while edits[at] == "I":
            whole.append("I")
            at += 1
        whole.append(edits[at])
        at += 1
    # a D comes before the insertions that precede the next kept turn
    return "".join(whole)


CLOSING = {"": (0, ""), "a": (0, ""), "u": (INSERT, "I"), "s": (2 * INSERT, "II")}


def _faults(text: str, repeated: bool) -> str:
    body = text.rstrip(BLANKS)
    return "blank" if not body else "duplicate" if repeated else "truncated" if body[-1] not in ".!?" else ""


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


_WAY = pa.struct({"start": pa.string(), "end": pa.string(), "cost": pa.int64(), "edits": pa.string()})
_PIECE = pa.schema([
    *[(name, pa.int64()) for name in ("piece", "low", "high", "turns", "blank", "duplicate", "truncated", "illegal")],
    ("opens", pa.string()), ("closes", pa.string()), ("kinds", pa.string()), ("ways", pa.list_(_WAY)),
    ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])
_STEP = pa.struct({"piece": pa.int64(), "state": pa.string(), "edits": pa.string(), "place": pa.int64()})
_REPORT = pa.schema([*[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")],
                     ("audit", pa.string()), ("path", pa.list_(_STEP))])
_TURN = pa.schema([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])


def _schema(turns: DataFrame, conversation: str, rest: pa.Schema) -> T.StructType:
    """The conversation's column followed by those of ``rest``."""
    return T.StructType([turns.schema[conversation], *turns.sparkSession.createDataFrame(rest.empty_table()).schema])


def _summary(rows: list[tuple]) -> dict:
    """What a piece of one conversation adds up to; ``rows`` holds (turn, role, text, copies, repeated)."""
    count = dict.fromkeys(["blank", "duplicate", "truncated", "illegal"], 0)
    kinds, roles, texts, before = [], [], [], None
    for _, role, text, copies, repeated in rows:
        fault, initial = _faults(text, repeated), role[:1]
        if before is not None:
            count["illegal"] += _illegal(before, initial)
        count["illegal"] += copies - 1
        before = initial
        if fault:
            count[fault] += 1
        count["blank" if fault == "blank" else "duplicate"] += copies - 1
        if fault in ("blank", "duplicate"):
            kinds.append("x" * copies)
            continue
        kind = initial if initial in ("s", "u", "a") else "o"
        kinds.append((kind.upper() if fault else kind) + "x" * (copies - 1))
        roles.append(role)
        texts.append(text)
    kinds = "".join(kinds)
    known = [turn for turn, *_ in rows if turn is not None]
    ways = [{"start": state, "end": end, "cost": cost, "edits": edits}
            for state in CLOSING for end, (cost, edits) in ways_through(kinds, state).items()]
    return {"low": min(known, default=None), "high": max(known, default=None), "turns": len(set(known)), **count,
            "opens": rows[0][1][:1], "closes": before, "kinds": kinds, "ways": ways, "roles": roles, "texts": texts}


def choose_ways(pieces: list[dict]) -> tuple[int, list[tuple[str, str]]]:
    """The cheapest way through all pieces: its cost, and (role before it, edits) of each piece.

    The last entry holds what is inserted at the end. Two ways through a piece differ in an
    edit within it, so the smallest string of edits can be chosen piece by piece.
    """
    onward = [{state: cost for state, (cost, _) in CLOSING.items()}]
    tables = [{} for _ in pieces]
    for table, piece in zip(tables, pieces):
        for way in piece["ways"]:
            table.setdefault(way["start"], []).append((way["edits"], way["end"], way["cost"]))
    for table in reversed(tables):
        onward.append({state: min(cost + onward[-1][end] for _, end, cost in ways) for state, ways in table.items()})
    total, state, path = onward[-1][""], "", []
    for table, here, after in zip(tables, onward[::-1], onward[-2::-1]):
        edits, end, _ = min(way for way in table[state] if way[2] + after[way[1]] == here[state])
        path.append((state, edits))
        state = end
    return total, [*path, (state, CLOSING[state][1])]


def _pieces(turns: DataFrame, conversation: str) -> DataFrame:
    """Sorted turns as pieces of one conversation each; equal turns travel as one row with their number."""
    counted = turns.groupBy(conversation, "turn", "role", "text").agg(F.count("*").alias("copies"))
    said = W.partitionBy(conversation, F.xxhash64("role", "text")).orderBy("turn")
    marked = counted.withColumn("repeated", F.row_number().over(said) > 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, rows, held, number = [], [], [], 0

        def close() -> None:
            nonlocal number, held
            if held:
                names.append(held[0][0])
                rows.append({"piece": held[0][1] << 32 | number, **_summary([row[2:] for row in held])})
                number, held = number + 1, []

        def batch_of() -> pa.RecordBatch:
            made = pa.RecordBatch.from_pylist(rows, schema=_PIECE)
            return pa.record_batch([pa.array(names, kind), *made.columns], names=[conversation, *made.schema.names])

        for batch in batches:
            kind = batch.schema.field(0).type
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if held and (row[0] != held[0][0] or len(held) == PIECE):
                    close()
                held.append(row)
            if rows:
                yield batch_of()
                names, rows = [], []
        close()
        if rows:
            yield batch_of()

    ordered = marked.orderBy(conversation, "turn", "role", "text")
    return ordered.select(conversation, F.spark_partition_id().cast("long").alias("part"), "turn", "role", "text", "copies",
                          "repeated").mapInArrow(cut, _schema(turns, conversation, _PIECE))


def _report(table: pa.Table) -> pa.Table:
    pieces = sorted(table.drop_columns([table.schema.names[0]]).to_pylist(), key=lambda piece: piece["piece"])
    cost, path = choose_ways(pieces)
    known = [piece for piece in pieces if piece["low"] is not None]
    distinct = sum(piece["turns"] for piece in known) - sum(a["high"] == b["low"] for a, b in zip(known, known[1:]))
    total = {name: sum(piece[name] for piece in pieces) for name in ("blank", "duplicate", "truncated", "illegal")}
    total["illegal"] += sum(_illegal(a["closes"], b["opens"]) for a, b in zip(pieces, pieces[1:]))
    steps, place = [], 0
    for piece, (state, edits) in zip(pieces, path):
        steps.append({"piece": piece["piece"], "state": state, "edits": edits, "place": place})
        place += len(edits) - edits.count("D")
    steps[-1]["edits"] += path[-1][1]
    row = {"gaps": known[-1]["high"] - known[0]["low"] + 1 - distinct if known else 0, **total, "cost": cost,
           "audit": "".join(edits for _, edits in path), "path": steps}
    made = pa.Table.from_pylist([row], schema=_REPORT)
    return made.add_column(0, table.schema.field(0), table.column(0).slice(0, 1))


def _rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        owners, rows = [], []
        for i, (kinds, roles, texts, state, edits, place) in enumerate(zip(*(x.to_pylist() for x in batch.columns[1:]))):
            kinds, said = iter(kinds), zip(roles, texts)
            for edit in edits:
                due = "a" if state == "u" else "u"
                if edit == "I":
                    role, text = ROLES[due], ""
                else:
                    kind = next(kinds)
                    if kind == "x":
                        continue
                    role, text = next(said)
                    if edit == "D":
                        continue
                    if edit == "R":
                        role = ROLES[due]
                owners.append(i)
                rows.append((place, role, text))
                state, place = role[0], place + 1
        places, roles, texts = zip(*rows) if rows else ((), (), ())
        yield pa.record_batch([batch.column(0).take(pa.array(owners, pa.int64())), pa.array(places, pa.int64()),
                               pa.array(roles, pa.string()), pa.array(texts, pa.string())],
                              names=[batch.schema.names[0], "turn", "role", "text"])


def repair_conversations(turns: DataFrame, conversation: str = "conv_id") -> tuple[DataFrame, DataFrame]:
    """Two tables: a report with one row per conversation, and the turns of the repaired conversations.

    ``turns`` has the columns ``conversation``, turn, role and text; others are not read. Turns
    are taken in order of turn (nulls first), role and text; a null role or text is one blank.
    A turn's first fault counts: blank, duplicate (role and text came earlier), truncated (it
    does not end with a full stop, question or exclamation mark).

    The report has gaps (missing turn numbers), the turns of each fault, illegal (neighbouring
    turns whose roles may not follow each other), the cost of the repair and its edits in order:
    Keep 0, Rerole 1, Delete 2, Insert 5, and 5 for a truncated turn that stays. Blank and repeated
    turns are always deleted. The repaired turns are numbered from 0; a conversation that loses
    all turns has none. Rows without a conversation id form one conversation.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(" ")).alias(name)
    rows = turns.select(conversation, F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))
    pieces = stored(_pieces(rows, conversation), "conversation-pieces")
    report = stored(pieces.drop("kinds", "roles", "texts").groupBy(conversation).applyInArrow(
        _report, _schema(rows, conversation, _REPORT)), "conversation-reports")
    steps = report.select(F.explode("path").alias("step")).select("step.*")
    repaired = (pieces.join(steps, "piece").select(conversation, "kinds", "roles", "texts", "state", "edits", "place")
                .mapInArrow(_rebuild, _schema(rows, conversation, _TURN)))
    return report.drop("path"), repaired
