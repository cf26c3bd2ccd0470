"""Repairing the turn structure of conversations with as few changes as possible.

A sound conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant; it may also be empty.  Turns are kept (cost 0), given
the other role (1), deleted (2) or inserted without text (5).  Blank turns and repeated ones
must go, and a kept turn that breaks off in mid-sentence costs 5 more.  Of all cheapest
repairs, the one whose edit letters (K, R, D, I) sort first is taken.

The repair is found by the Viterbi algorithm.  For each of the four roles the result can end
in, one survivor is followed, stored as a path in a tree of backpointers.  Each node counts
what refers to it; once all survivors descend from one node, the edits up to it are final and
leave memory.  Survivors of equal cost are told apart by all edits since they parted.

Spark orders the turns of all conversations into ranges, numbers them and cuts them into
blocks, so that a conversation of any length is decided by many tasks: each block reports
what it costs from every role to every other, a pass over these reports fixes the roles at
the borders, and the blocks are then decided on their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import stash

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
SOUND, BLANK, DUPLICATE, TRUNCATED = "-bdt"
WHITE = " \t\n\x0b\f\r"

# What the repaired turns end with so far.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
INITIAL = {SYSTEM: "s", USER: "u", ASSISTANT: "a"}

# Turns of a block are numbers with the same higher bits.
BLOCK_BITS = 12


class Node:
    """A turn's edits on a path of the tree, and how many survivors and nodes refer to it."""

    __slots__ = ("parent", "edits", "roles", "references")

    def __init__(self, parent: Node | None, edits: str, roles: str):
        self.parent, self.edits, self.roles, self.references = parent, edits, roles, 1


@lru_cache(None)
def moves(state: int, role: str, fault: str) -> list[tuple[int, int, str, str]]:
    """What can happen to a turn: (new state, cost, edit letters, resulting role initials)."""
    found = [(state, DELETE_COST, "D", "-")]
    if fault in (BLANK, DUPLICATE):
        return found
    broken = TRUNCATED_COST if fault == TRUNCATED else 0
    if state == NOTHING and role == "s":
        found.append((SYSTEM, broken, "K", "s"))
    # Directly, or behind an inserted turn.  Two inserted ones in a row never pay.
    between = FOLLOWS[state]
    for before, cost, edits, roles in ((state, 0, "", ""), (between, INSERT_COST, "I", INITIAL[between])):
        after = FOLLOWS[before]
        keeps = role == INITIAL[after]
        cost += broken + (0 if keeps else REROLE_COST)
        found.append((after, cost, edits + ("K" if keeps else "R"), roles + INITIAL[after]))
    return found


def sorts_before(a: Node, a_edits: str, b: Node, b_edits: str) -> bool:
    """Whether the edits through ``a`` sort before those through ``b``.

    Both paths are equally long, so they are followed back together to where they part.
    """
    left, right = [a_edits], [b_edits]
    while a is not b:
        left.append(a.edits)
        right.append(b.edits)
        a, b = a.parent, b.parent
    return "".join(reversed(left)) < "".join(reversed(right))


def drop_hopeless(best: dict) -> None:
    """Forget survivors that another one beats whatever follows."""
    cost = {state: found[0] for state, found in best.items()}
    far = 1 << 60
    user, assistant = cost.get(USER, far), cost.get(ASSISTANT, far)
    sound = min(assistant, user + INSERT_COST)
    limits = {
        NOTHING: sound + DELETE_COST,
        SYSTEM: sound,
        USER: assistant + INSERT_COST,
        ASSISTANT: user + INSERT_COST,
    }
    for state, value in cost.items():
        if value > limits[state]:
            del best[state]


def survivors(roles: str, faults: str, entry: int = NOTHING) -> dict[int, tuple[int, list[str], list[str]]]:
    """The cheapest repair of a stretch of turns for each state it can end in.

    ``roles`` has the initial and ``faults`` the fault of each turn.  Returns the cost, and
    for each turn its edit letters and the roles that come of them.
    """
    root = Node(None, "", "")
    alive = {entry: (0, root)}
    done: tuple[list[str], list[str]] = ([], [])
    for role, fault in zip(roles, faults, strict=True):
        best: dict[int, tuple[int, Node, str, str]] = {}
        for state, (cost, node) in alive.items():
            for after, price, edits, made in moves(state, role, fault):
                known = best.get(after)
                total = cost + price
                if known is None or total < known[0] or (
                    total == known[0] and sorts_before(node, edits, known[1], known[2])
                ):
                    best[after] = (total, node, edits, made)
        drop_hopeless(best)
        before, alive = alive, {}
        for state, (cost, parent, edits, made) in best.items():
            parent.references += 1
            alive[state] = (cost, Node(parent, edits, made))
        for _, node in before.values():
            node.references -= 1
            while not node.references and node is not root:
                node = node.parent
                node.references -= 1
        if root.references == 1:
            # All survivors share the turns below the root up to the first fork.
            path = [next(iter(alive.values()))[1]]
            while path[-1].parent is not root:
                path.append(path[-1].parent)
            while root.references == 1 and path:
                root = path.pop()
                root.parent = None
                done[0].append(root.edits)
                done[1].append(root.roles)
    found = {}
    for state, (cost, node) in alive.items():
        edits, made = [], []
        while node is not root:
            edits.append(node.edits)
            made.append(node.roles)
            node = node.parent
        found[state] = (cost, done[0] + edits[::-1], done[1] + made[::-1])
    return found


def finish(found: dict[int, tuple[int, list[str], list[str]]]) -> tuple[int, list[str], list[str]]:
    """The best complete repair: as it is, or with an assistant turn after a last user turn."""
    complete = [found[state] for state in (NOTHING, ASSISTANT) if state in found]
    if USER in found:
        complete.append(close(found[USER]))
    return min(complete, key=lambda repair: (repair[0], "".join(repair[1])))


def close(repair: tuple[int, list[str], list[str]]) -> tuple[int, list[str], list[str]]:
    cost, edits, made = repair
    return cost + INSERT_COST, [*edits[:-1], edits[-1] + "I"], [*made[:-1], made[-1] + "a"]


@lru_cache(50_000)
def decide(roles: str, faults: str, entry: int | None, leave: int | None, last: bool) -> tuple[str, str]:
    """Edits and resulting roles of each turn of a block, separated by spaces.

    Without ``entry`` the block is a whole conversation; otherwise the border states are known.
    """
    if entry is None:
        _, edits, made = finish(survivors(roles, faults))
    else:
        repair = survivors(roles, faults, entry)[leave]
        _, edits, made = close(repair) if last and leave == USER else repair
    return " ".join(edits), " ".join(made)


def summarise(roles: str, faults: str) -> list[int]:
    """A block's cost from each state to each other, -1 if it can't be best, then the places of
    these repairs in the order of their edits."""
    costs, edits = [-1] * 16, [""] * 16
    for entry in range(4):
        for leave, (cost, letters, _) in survivors(roles, faults, entry).items():
            costs[4 * entry + leave], edits[4 * entry + leave] = cost, "".join(letters)
    order = {letters: place for place, letters in enumerate(sorted(set(edits)))}
    return costs + [order[letters] for letters in edits]


def border_states(blocks: list[list[int]]) -> list[tuple[int, int]]:
    """The states at which the best repair of a conversation enters and leaves each block.

    Edits of the same turns never begin one another, so comparing them block by block gives
    the order of the whole.
    """
    alive = {NOTHING: (0, 0)}
    steps = []
    for block in blocks:
        best: dict[int, tuple[int, tuple[int, int], int]] = {}
        for entry, (cost, place) in alive.items():
            for leave in range(4):
                if block[4 * entry + leave] >= 0:
                    offer = (cost + block[4 * entry + leave], (place, block[16 + 4 * entry + leave]), entry)
                    best[leave] = min(best.get(leave, offer), offer)
        order = {key: place for place, key in enumerate(sorted(key for _, key, _ in best.values()))}
        alive = {leave: (cost, order[key]) for leave, (cost, key, _) in best.items()}
        steps.append({leave: entry for leave, (_, _, entry) in best.items()})
    ends = {leave: (cost + (INSERT_COST if leave == USER else 0), place) for leave, (cost, place) in alive.items()}
    state = min((leave for leave in ends if leave != SYSTEM), key=ends.get)
    borders = []
    for step in reversed(steps):
        borders.append((step[state], state))
        state = step[state]
    return borders[::-1]


def _decide(roles: pa.Array, faults: pa.Array, entry: pa.Array, leave: pa.Array, last: pa.Array) -> pa.Array:
    found = [decide(*row) for row in zip(*(c.to_pylist() for c in (roles, faults, entry, leave, last)), strict=True)]
    return pa.StructArray.from_arrays(
        [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.string())], ["edits", "roles"]
    )


def _summarise(roles: pa.Array, faults: pa.Array) -> pa.Array:
    pairs = zip(roles.to_pylist(), faults.to_pylist(), strict=True)
    return pa.array([summarise(*pair) for pair in pairs], pa.list_(pa.int32()))


def _border_states(blocks: pa.Array) -> pa.Array:
    rows = [[{"entry": a, "leave": b} for a, b in border_states(value)] for value in blocks.to_pylist()]
    return pa.array(rows, pa.list_(pa.struct([("entry", pa.int32()), ("leave", pa.int32())])))


def _initial(turn: Column) -> Column:
    """The first letter of a turn's role if it is one of the three that fit somewhere, else ``?``."""
    return F.when(turn["role"].rlike("^[sua]"), F.left(turn["role"], F.lit(1))).otherwise("?")


def _same(left: DataFrame, right: DataFrame, *keys: str) -> Column:
    """Join condition in which null keys match each other."""
    condition = F.lit(True)
    for key in keys:
        condition &= left[key].eqNullSafe(right[f"_{key}"])
    return condition


def _joined(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
    """``left`` with the columns of ``right``; keys match null-safely, unmatched rows stay."""
    right = right.withColumnsRenamed({key: f"_{key}" for key in keys})
    return left.join(right, _same(left, right, *keys), "left").drop(*[f"_{key}" for key in keys])


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.  Turns are
    taken by number, nulls first; those of one number by role, then in a fixed order of their
    texts.  A null role or text counts as one space, and turns with a null ``conv_id`` form one
    conversation.  An empty table gives an empty one.

    Returns ``conv_id``, ``position`` (rising within a conversation), the ``turn`` and ``role``
    it had, its ``fault`` (``b`` blank, ``d`` role and text seen earlier, ``t`` no final ``.``,
    ``!`` or ``?``, ``-`` none), the ``edit`` (K, R, D or I), and ``new_role`` and ``text``
    after the repair, null for deleted turns.  Inserted turns have no turn, role or fault.
    """
    decision = F.arrow_udf(_decide, "struct<edits:string,roles:string>")
    summary = F.arrow_udf(_summarise, "array<int>")
    states = F.arrow_udf(_border_states, "array<struct<entry:int,leave:int>>")
    said = turns.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    said = said.withColumn("message", F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary"))))
    ending = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = F.when(ending == "", BLANK).when(ending.isin(".", "!", "?"), SOUND).otherwise(TRUNCATED)
    # Without texts, and with a last key that parts even repeated rows.
    keys = ["conv_id", "turn", "role", "message", "copy"]
    brief = said.select(*keys[:4], fault.alias("fault"), F.monotonically_increasing_id().alias("copy"))
    ordered = brief.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
    ordered = stash(ordered.withColumn("at", F.monotonically_increasing_id()), "turns")

    first = ordered.groupBy("conv_id", "message").agg(F.min("at").alias("first"), F.count("at").alias("times"))
    marked = _joined(ordered, first.where("times > 1").drop("times"), "conv_id", "message")
    again = (F.col("at") > F.col("first")) & (F.col("fault") != BLANK)
    marked = marked.withColumn("fault", F.when(again, DUPLICATE).otherwise(F.col("fault")))
    blocks = marked.groupBy("conv_id", F.shiftright("at", BLOCK_BITS).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("at", "turn", "role", "fault", "message"))).alias("turns")
    )
    blocks = blocks.select(
        "*",
        F.array_join(F.transform("turns", _initial), "").alias("roles"),
        F.array_join(F.transform("turns", lambda t: t["fault"]), "").alias("faults"),
    )
    blocks = stash(blocks, "turn-blocks")

    # Conversations that lie in several blocks.
    cut = blocks.groupBy("conv_id").agg(F.count("block").alias("parts")).where("parts > 1")
    reports = _joined(blocks.select("conv_id", "block", "roles", "faults"), cut, "conv_id").where("parts > 1")
    reports = reports.select("conv_id", F.struct("block", summary("roles", "faults").alias("costs")).alias("report"))
    reports = reports.groupBy("conv_id").agg(F.sort_array(F.collect_list("report")).alias("reports"))
    borders = reports.withColumn("states", states(F.transform("reports", lambda r: r["costs"])))
    borders = borders.select(
        "conv_id", F.size("states").alias("parts"), F.posexplode(F.arrays_zip("reports", "states")).alias("part", "b")
    ).select("conv_id", F.col("b.reports.block").alias("block"), "b.states.*", (F.col("part") + 1 == F.col("parts")).alias("last"))

    decided = _joined(blocks, borders, "conv_id", "block")
    decided = decided.withColumn("made", decision("roles", "faults", "entry", "leave", F.coalesce("last", F.lit(True))))
    edits = decided.select(
        "conv_id",
        F.explode(
            F.arrays_zip(
                "turns", F.split("made.edits", " ").alias("edits"), F.split("made.roles", " ").alias("roles")
            )
        ).alias("t"),
    )
    letters = F.posexplode(F.split("t.edits", "")).alias("step", "edit")
    edits = edits.select("conv_id", "t.turns.*", "t.roles", letters).where("edit <> ''")
    own = F.when(F.col("edit") != "I", F.lit(True))
    new = F.substring("roles", F.col("step") + 1, F.lit(1))
    edits = edits.select(
        "conv_id",
        (F.col("at") * 4 + F.col("step")).alias("position"),
        *[F.when(own, F.col(c)).alias(c) for c in ("turn", "role", "fault")],
        "edit",
        F.when(F.col("edit") == "K", F.col("role")).when(new == "u", "user").when(new == "a", "assistant").alias("new_role"),
        "message",
    )
    texts = said.select("conv_id", "message", "text").dropDuplicates(["conv_id", "message"])
    text = F.when(F.col("edit").isin("K", "R"), F.col("text")).when(F.col("edit") == "I", "")
    return _joined(edits, texts, "conv_id", "message").withColumn("text", text).drop("message")


class _Report:
    """What is known of one conversation while its edits pass by."""

    def __init__(self):
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = self.cost = 0
        self.first = self.turn = self.role = None
        self.audit: list[str] = []
        self.digest = hashlib.sha256()
        self.filled = False

    def add(self, turn, role, fault, edit, new_role, text) -> None:
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if edit != "I":
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn = turn
                self.turns += 1
            self.blank += fault == BLANK
            self.duplicate += fault == DUPLICATE
            self.truncated += fault == TRUNCATED
            self.cost += TRUNCATED_COST * (fault == TRUNCATED and edit != "D")
            self.illegal += self.role is not None and self.role + role[:1] not in ("su", "ua", "au")
            self.role = role[:1]
        if new_role is not None:
            self.digest.update(("\n" if self.filled else "").encode() + f"{new_role}:{text}".encode())
            self.filled = True

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        counts = (gaps, self.blank, self.duplicate, self.truncated, self.illegal, self.cost)
        return (*counts, "".join(self.audit), self.digest.hexdigest())


def report(edits: DataFrame) -> DataFrame:
    """One row per conversation of what ``repair`` found and did.

    ``gaps`` counts missing turn numbers, ``blank``, ``duplicate`` and ``truncated`` the faults,
    ``illegal`` neighbours whose roles can't follow each other; ``cost`` and ``audit`` are those
    of the repair, and ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.
    Edits are read in order, one batch at a time, as the digest needs.
    """
    key = edits.schema["conv_id"].dataType.simpleString()
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = f"conv_id {key}, " + ", ".join(f"{n} long" for n in names) + ", audit string, repaired_sha256 string"
    columns = ["conv_id", "turn", "role", "fault", "edit", "new_role", "text"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind = None, None, None
        for batch in batches:
            done = []
            kind = batch.schema.field("conv_id").type
            for conversation, *edit in zip(*(batch.column(c).to_pylist() for c in columns), strict=True):
                if state is None or conversation != current:
                    if state is not None:
                        done.append((current, *state.row()))
                    current, state = conversation, _Report()
                state.add(*edit)
            yield table(done, kind)
        if state is not None:
            yield table([(current, *state.row())], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        kinds = [kind, *[pa.int64()] * len(names), pa.string(), pa.string()]
        values = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        arrays = [pa.array(column, of) for column, of in zip(values, kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, ["conv_id", *names, "audit", "repaired_sha256"])

    in_order = edits.select("position", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return in_order.mapInArrow(read, schema)
