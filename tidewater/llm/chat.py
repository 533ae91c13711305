"""Chat formatting with minimum-cost role repair.

Training wants conversations of the form: an optional system turn, then user
and assistant turns in alternation, ending with the assistant. An assistant
turn may be followed by the results of tools, which the assistant then answers.
Raw ones break it. An automaton over the last role written tells which next roles are legal;
each turn can keep its role or be relabelled, join the turn before it, or have
an empty turn put in front. Dynamic programming finds the cheapest repair.

One step of the automaton is a small matrix of costs, and steps combine like
matrix products in (min, +). So a long conversation is cut into chunks: each
chunk yields one matrix, the matrices of a conversation give the state at
every cut, and the chunks are then repaired and rendered on their own. No task
holds a whole conversation's texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.rows import arrow_schema, slices, text_slices
from tidewater.operators.staging import materialize

START, SYSTEM, USER, ASSISTANT, TOOL = range(5)  # the last role written
ROLES = ["", "system", "user", "assistant", "tool"]
STATES = len(ROLES)
CHUNK = 512  # turns repaired at once at most,
ROOM = 1 << 24  # with this many characters, or a single longer turn
NEVER = 1 << 40

# What it costs to follow one role by another, and the empty turns put between them.
MERGE, INSERT = 2, 3
FOLLOW = {
    (START, SYSTEM): (0, []), (START, USER): (0, []), (SYSTEM, USER): (0, []),
    (USER, ASSISTANT): (0, []), (ASSISTANT, USER): (0, []),
    (SYSTEM, SYSTEM): (MERGE, None), (USER, USER): (MERGE, None), (ASSISTANT, ASSISTANT): (MERGE, None),
    (START, ASSISTANT): (INSERT, [USER]), (SYSTEM, ASSISTANT): (INSERT, [USER]),
    (ASSISTANT, TOOL): (0, []), (TOOL, TOOL): (0, []), (TOOL, ASSISTANT): (0, []),
    (USER, TOOL): (INSERT, [ASSISTANT]), (TOOL, USER): (INSERT, [ASSISTANT]),
    (START, TOOL): (2 * INSERT, [USER, ASSISTANT]), (SYSTEM, TOOL): (2 * INSERT, [USER, ASSISTANT]),
}
FINISH = {START: (0, []), SYSTEM: (2 * INSERT, [USER, ASSISTANT]), USER: (INSERT, [ASSISTANT]), ASSISTANT: (0, []), TOOL: (INSERT, [ASSISTANT])}
# Relabelling: row is the role given (0: null or unknown), column the role written. Results of tools stay what they are.
RELABEL = np.array([
    [NEVER, 2, 1, 1, NEVER], [NEVER, 0, 3, 5, NEVER], [NEVER, 6, 0, 4, NEVER], [NEVER, 6, 4, 0, NEVER], [NEVER, NEVER, NEVER, NEVER, 0],
])
STEP = np.array([[FOLLOW.get((a, b), (NEVER,))[0] for b in range(STATES)] for a in range(STATES)])
END = np.array([FINISH[s][0] for s in range(STATES)])

TURNS = "conv_id bigint, turn bigint, role string, text string, chunk bigint, pos int, costs array<bigint>"
TEXT = 3  # where turns have their text
PARTS = "conv_id bigint, part bigint, turn bigint, role string, repair string, rendered string"


def _given(role: str | None) -> int:
    role = (role or "").strip().lower()
    return ROLES.index(role) if role in ROLES else 0


def chunk_costs(roles: list[str | None]) -> np.ndarray:
    """The least cost from each state before ``roles`` to each state after them."""
    total = np.where(np.eye(STATES, dtype=bool), 0, NEVER)
    for role in roles:
        step = STEP + RELABEL[_given(role)]
        total = np.minimum((total[:, :, None] + step[None]).min(axis=1), NEVER)
    return total


def repair(roles: list[str | None], before: int, after: int | None = None) -> list[int]:
    """The cheapest roles to write, from state ``before`` to ``after`` (None: a legal end). Ties go to the lower state."""
    cost, back = np.where(np.arange(STATES) == before, 0, NEVER), []
    for role in roles:
        ways = cost[:, None] + STEP + RELABEL[_given(role)]
        back.append(ways.argmin(axis=0))
        cost = np.minimum(ways.min(axis=0), NEVER)
    state = int((cost + END).argmin()) if after is None else after
    path = []
    for step in reversed(back):
        path.append(state)
        state = int(step[state])
    return path[::-1]


def _open(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


CLOSE = "<|im_end|>\n"


def render(texts: list[str | None], roles: list[int], before: int, last: bool) -> list[str]:
    """One piece of the formatted conversation per turn; joined in order they are the whole.

    Markers inside a text are written ``<\\|`` so that they stay text.
    """
    parts = []
    for text, role in zip(texts, roles):
        text = (text or "").replace("<|", "<\\|")
        _, between = FOLLOW[before, role]
        if between is None:
            parts.append("\n" + text)
        else:
            empty = "".join(_open(r) + CLOSE for r in between)
            parts.append((CLOSE if before != START else "") + empty + _open(role) + text)
        before = role
    if last and parts:
        parts[-1] += CLOSE + "".join(_open(r) + CLOSE for r in FINISH[before][1])
    return parts


def _runs(batches: Iterable[pa.RecordBatch], key: int, most: int | None = None, room: int | None = None) -> Iterator[list[tuple]]:
    """Consecutive rows with the same ``key`` column: at most ``most`` at once, whose texts have ``room`` characters together or are one."""
    run: list[tuple] = []
    size = 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            length = len(row[TEXT] or "") if room else 0
            if run and (row[key] != run[0][key] or len(run) == most or room and size + length > room):
                yield run
                run, size = [], 0
            run.append(row)
            size += length
    if run:
        yield run


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def format_conversations(turns: DataFrame, work_dir: str) -> DataFrame:
    """Repair and render ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns one row per turn: ``conv_id``, ``part`` (orders the turns of a
    conversation), ``turn``, the ``role`` written, the ``repair`` made (keep,
    relabel, merge or insert) and ``rendered``. The pieces of a conversation,
    joined by ``part``, are its formatted text. Turns with equal numbers are
    ordered by role and text, null first; a null text is empty, null and
    unknown roles take whichever role is cheapest, and turns without a
    conversation id form one conversation. A task holds the texts of one chunk
    at a time: ``CHUNK`` turns of ``ROOM`` characters in all, or one longer turn.
    """
    turn_fields, part_fields = arrow_schema(TURNS), arrow_schema(PARTS)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32  # partitions are in conversation order
        for n, run in enumerate(_runs(text_slices(batches, TEXT), 0, CHUNK, ROOM)):
            costs = chunk_costs([r[2] for r in run]).ravel().tolist()
            yield _batch([(*r, first + n, i, costs if i == len(run) - 1 else None) for i, r in enumerate(run)], turn_fields)

    # Even a turn number that many rows share is dealt over several tasks.
    order = ["conv_id", "turn", "role", "text"]
    dealt = turns.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
    chunks = materialize(dealt.mapInArrow(cut, TURNS), f"{work_dir}/turns")

    states = "chunk bigint, before int, after int, last boolean"
    state_fields = arrow_schema(states)

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(slices(batches), 0):
            cost, back = np.where(np.arange(STATES) == START, 0, NEVER), []
            for row in run:
                ways = cost[:, None] + np.array(row[2]).reshape(STATES, STATES)
                back.append(ways.argmin(axis=0))
                cost = np.minimum(ways.min(axis=0), NEVER)
            after, found = int((cost + END).argmin()), []
            for row, step in zip(reversed(run), reversed(back)):
                before = int(step[after])
                found.append((row[1], before, after, row is run[-1]))
                after = before
            yield _batch(found, state_fields)

    summaries = chunks.filter(F.col("costs").isNotNull()).select("conv_id", "chunk", "costs")
    cuts = materialize(
        summaries.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(route, states), f"{work_dir}/states"
    )

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(text_slices(batches, TEXT), 4):
            _, _, _, _, chunk, _, before, after, last = run[0]
            roles = repair([r[2] for r in run], before, after)
            parts, found = render([r[3] for r in run], roles, before, last), []
            for row, role, text in zip(run, roles, parts):
                between = FOLLOW[before, role][1]
                what = "merge" if between is None else "insert" if between else "keep" if _given(row[2]) == role else "relabel"
                found.append((row[0], chunk * CHUNK + row[5], row[1], ROLES[role], what, text))
                before = role
            yield _batch(found, part_fields)

    joined = chunks.drop("costs").join(cuts, "chunk").select("conv_id", "turn", "role", "text", "chunk", "pos", "before", "after", "last")
    return joined.repartition("chunk").sortWithinPartitions("chunk", "pos").mapInArrow(write, PARTS)
