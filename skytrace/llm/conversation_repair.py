"""Conversations repaired at least cost, with an audit of the edits.

A sound conversation is empty, or has user and assistant turns in alternation, user first and
assistant last, after at most one system turn. Four edits lead there, each with a letter in
the audit: D deletes a turn (cost 4), I inserts an empty user or assistant turn (3), K keeps a
turn, R gives it the role of user or assistant (3). Blank and repeated turns must be deleted; a turn
cut off in mid-sentence costs 3 unless it is deleted.

Dynamic programming gives the cost of every (turn, state) and the edits of cheapest repairs as
arcs between these nodes. Of all cheapest repairs the one with the least audit, in ASCII order,
is found by prefix doubling: nodes are ranked by their audits' first letter, then by the first
2, 4, 8 letters and so on, each rank made of two ranks of half the length, while pointers to
the node behind those letters double too. The pointers spell all audits at once, without
walking along each conversation, and conversations whose starts end with equal ranks share one
audit text.

All conversations of a batch are worked on together by array operations. A conversation is
held by one task as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.streams import whole_groups

DELETE, INSERT, RELABEL, CUT_OFF = 4, 3, 3, 3

#: States: nothing so far, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The state behind a user or assistant turn that is put in, from each state.
PUT_IN = np.array([USER, USER, ASSISTANT, USER])
#: The state behind a kept turn, by state and role (system, user, assistant, other); -1: not allowed.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])

#: Audit letters in ASCII order; 0 ends an audit.
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
_NEVER = 1 << 40

#: Turns worked on together at least, unless the task has fewer.
BATCH_TURNS = 20_000

REPAIRED = ("conversation string, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
            "audit string, repaired array<struct<role: string, text: string>>")


def cheapest_edits(roles: np.ndarray, drop: np.ndarray, cut_off: np.ndarray,
                   first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Costs, least optimal letters and next nodes for all states before each turn of all conversations.

    ``first`` has each conversation's first turn, and the number of turns at its end.
    Conversation c, turn i (or its end) and state s have node 4 * (i + c) + s.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    ends = first[1:] + np.arange(len(lengths))
    cost = np.zeros((len(roles) + len(lengths), 4), np.int64)
    letter = np.zeros(cost.shape, np.int8)
    target = np.zeros(cost.shape, np.int64)
    states = np.arange(4)

    def settle(at: np.ndarray, options: np.ndarray, targets: np.ndarray) -> None:
        """Options are by letter (end, D, I, K, R); insertions lead to states of the same turn."""
        plain = options.min(axis=0)
        best = plain.copy()
        for _ in range(2):  # two insertions lead from any state to any later one
            best = np.minimum(best, INSERT + best[:, PUT_IN])
        options[2] = INSERT + best[:, PUT_IN]
        cost[at] = best
        letter[at] = least = np.argmax(options == best, axis=0)  # letters are in ASCII order
        targets[2] = 4 * at[:, None] + PUT_IN
        target[at] = np.take_along_axis(targets, least[None], axis=0)[0]

    options = np.full((5, len(lengths), 4), _NEVER)
    options[0][:, [START, ASSISTANT]] = 0
    nodes = 4 * ends[:, None] + states
    settle(ends, options, np.stack([nodes] * 5))
    for back in range(1, int(lengths.max(initial=0)) + 1):
        active = order[:np.searchsorted(-lengths[order], -back, side="right")]
        at = ends[active] - back
        turn = first[active + 1] - back
        behind, late = cost[at + 1], (CUT_OFF * cut_off[turn])[:, None]
        must_go = drop[turn][:, None]
        kept = KEPT[:, roles[turn]].T
        options = np.full((5, len(active), 4), _NEVER)
        options[1] = DELETE + behind
        options[3] = np.where(must_go | (kept < 0), _NEVER, late + np.take_along_axis(behind, np.maximum(kept, 0), axis=1))
        options[4] = np.where(must_go, _NEVER, RELABEL + late + behind[:, PUT_IN])
        next_turn = 4 * (at[:, None] + 1)
        targets = np.stack([next_turn + states, next_turn + states, next_turn + states, next_turn + kept, next_turn + PUT_IN])
        settle(at, options, targets)
    return cost.ravel(), letter.ravel(), target.ravel()


def least_audits(letter: np.ndarray, target: np.ndarray,
                 starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nodes along each start's audit, their offsets by start, and the starts' ranks by whole audit."""
    over = letter == 0
    pointers = [np.where(over, np.arange(len(letter)), target)]
    rank, steps = letter.astype(np.int64), (~over).astype(np.int64)
    while (~over[pointers[-1]]).any():
        pointer = pointers[-1]
        _, rank = np.unique(rank * (int(rank.max()) + 1) + rank[pointer], return_inverse=True)
        steps = steps + steps[pointer]
        pointers.append(pointer[pointer])
    lengths = steps[starts]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    nodes = np.repeat(starts, lengths)
    ahead = np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)
    for power, pointer in enumerate(pointers):
        far = (ahead >> power) & 1 == 1
        nodes[far] = pointer[nodes[far]]
    return nodes, offsets, rank[starts]


def _first_of_its_kind(first: np.ndarray, role: pa.Array, text: pa.Array) -> np.ndarray:
    """Which turns have a role and text not seen earlier in their conversation."""
    roles, texts = (column.dictionary_encode().indices.to_numpy().astype(np.int64) for column in (role, text))
    owner = np.repeat(np.arange(len(first) - 1), np.diff(first))
    _, earliest = np.unique((owner * (roles.max() + 1) + roles) * (texts.max() + 1) + texts, return_index=True)
    new = np.zeros(len(roles), bool)
    new[earliest] = True
    return new


def _repair(turns: pa.Table) -> pa.RecordBatch:
    """Repair all conversations of a table sorted by conversation and turn."""
    names = turns["conversation"].combine_chunks()
    changes = np.flatnonzero(pc.not_equal(names[1:], names[:-1]).to_numpy(zero_copy_only=False)) + 1
    first = np.concatenate([[0], changes, [len(names)]])
    role, text = turns["role"].combine_chunks(), turns["text"].combine_chunks()
    initial, number = turns["initial"].to_numpy(), turns["turn"].to_pandas().to_numpy(np.float64)
    follows = np.ones(len(names), bool)
    follows[first[:-1]] = False
    fault = np.where(~_first_of_its_kind(first, role, text) & (turns["fault"].to_numpy() != 1), 2, turns["fault"].to_numpy())
    kinds = [np.add.reduceat(fault == kind, first[:-1], dtype=np.int64) for kind in (1, 2, 3)]
    apart = np.diff(number, prepend=number[:1])
    missing = np.where(follows & (apart > 1), apart - 1, 0)
    sound = np.isin(4 * np.roll(initial, 1) + initial, [4 * 0 + 1, 4 * 1 + 2, 4 * 2 + 1])  # su, ua, au
    illegal = np.add.reduceat(follows & ~sound, first[:-1], dtype=np.int64)

    cost, letter, target = cheapest_edits(initial, (fault == 1) | (fault == 2), fault == 3, first)
    starts = 4 * (first[:-1] + np.arange(len(first) - 1)) + START
    nodes, offsets, ranks = least_audits(letter, target, starts)
    spelled = LETTERS[letter[nodes]].tobytes().decode("ascii")
    audits: dict[int, str] = {}
    for rank, start, end in zip(ranks.tolist(), offsets[:-1].tolist(), offsets[1:].tolist()):
        if rank not in audits:
            audits[rank] = spelled[start:end]

    edit, owner = letter[nodes], np.repeat(np.arange(len(first) - 1), np.diff(offsets))
    stays = edit != 1
    turn = (nodes // 4 - owner)[stays]
    edit, put_in = edit[stays], PUT_IN[nodes[stays] % 4]
    new_role = pa.array(np.where(put_in == USER, "user", "assistant"), pa.string())
    source = pa.array(turn, mask=edit == 2)
    roles = pc.if_else(pa.array(edit == 3), role.take(source), new_role)
    lines = pa.StructArray.from_arrays([roles, pc.fill_null(text.take(source), "")], ["role", "text"])
    of_conversation = np.concatenate([[0], np.cumsum(stays)])[offsets]
    return pa.RecordBatch.from_pydict({
        "conversation": names.take(pa.array(first[:-1])), "gaps": np.add.reduceat(missing, first[:-1]).astype(np.int64), **dict(zip(("blank", "duplicate", "truncated"), map(pa.array, kinds))),
        "illegal": illegal, "cost": cost[starts], "audit": pa.array([audits[rank] for rank in ranks.tolist()], pa.string()),
        "repaired": pa.ListArray.from_arrays(pa.array(of_conversation, pa.int32()), lines)})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text) with its faults and its repair.

    Turns are in order of ``turn``, nulls first; those of one number in order of role and text.
    Missing roles and texts count as one space, so such turns are of no known role, or blank.
    Rows without conv_id form one conversation. Further columns are ignored. Returns

    * conv_id; gaps, how many numbers are missing between the lowest and the highest turn;
    * blank, duplicate, truncated: turns by their first fault; illegal: neighbours whose roles
      can't follow each other;
    * cost and audit of the least repair, and the repaired turns (role, text) in order.
    """
    text, role = (F.coalesce(c, F.lit(" ")) for c in ("text", "role"))
    initial = F.left(role, F.lit(1))
    coded = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"), F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"), text.alias("text"),
        F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3).alias("initial"),
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), 1).when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0).alias("fault"))

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "conversation", enough=BATCH_TURNS):
            yield _repair(table)

    in_order = coded.repartition("conversation").sortWithinPartitions(
        "conversation", F.col("turn").asc_nulls_first(), "role", "text")
    conv_id = F.nullif("conversation", F.lit("")).cast(turns.schema["conv_id"].dataType)
    return in_order.mapInArrow(repair, REPAIRED).select(conv_id.alias("conv_id"), "*").drop("conversation")
