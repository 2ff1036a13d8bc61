"""Repair of conversations whose turns are missing, empty, repeated, cut off or given to the wrong speaker."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Prices of the edits; a turn that is kept as it is costs nothing, and a cut-off turn that stays costs one more.
REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1
#: What a conversation ends with so far: "" for nothing, s for system, u for user, a for assistant. Then one of these turns is due.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
#: Turns to insert before a conversation may end.
MISSING = {"": 0, "s": 2, "u": 1, "a": 0}
ROLE = {"u": "user", "a": "assistant"}
#: At most how much dearer the rest of a conversation is from the first state than from the second.
BEHIND = {("", "s"): 0, ("", "u"): INSERT, ("", "a"): 0, ("s", ""): 2 * INSERT, ("s", "u"): INSERT, ("s", "a"): 2 * INSERT,
          ("u", ""): INSERT + DELETE, ("u", "s"): INSERT, ("u", "a"): INSERT, ("a", ""): DELETE, ("a", "s"): 0, ("a", "u"): INSERT}
#: Neighbouring roles that need no repair.
LEGAL = frozenset(("su", "ua", "au"))

FAULTS = ("blank", "duplicate", "truncated")
#: ASCII white space, to be trimmed off.
SPACES = " \t\n\v\f\r"
RESULT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired_sha256 string")


class _Branch:
    """Edits in a row that the same survivors share; ``uses`` counts the branches and survivors that go on from them."""

    __slots__ = ("before", "letters", "uses")

    def __init__(self, before: _Branch | None) -> None:
        self.before, self.letters, self.uses = before, bytearray(), 1


class Repair:
    """The cheapest edits that leave an optional system turn and then pairs of user and assistant.

    For each state that a conversation can be in, one survivor is kept: the
    cheapest edits that lead there, and of equally cheap ones those whose letters
    come first. Survivors are held in the order of their letters, all edits back to where they
    part included, so the next tie is settled by their places and the new letters.

    Their edits form a tree. A branch that no survivor uses is dropped; once all
    survivors share a branch, its edits are final and move to ``audit``. A survivor that is
    too dear to catch up is given up. Each carries the hash of its turns, so no text is held.
    """

    def __init__(self) -> None:
        self.audit, self.root = bytearray(), _Branch(None)
        self.survivors = [("", 0, _Branch(self.root), hashlib.sha256())]

    def add(self, role: str, text: str, fault: str | None) -> None:
        """Take the next turn; one that is blank or a duplicate can only be deleted."""
        best: dict[str, tuple] = {}  # per state: cost, place of the survivor it comes from, new letters, new turns

        def offer(state: str, *option) -> None:
            if state not in best or option < best[state]:
                best[state] = option

        own = f"{role}:{text}"
        for place, (state, cost, _, _) in enumerate(self.survivors):
            offer(state, cost + DELETE, place, b"D", ())
            if fault in ("blank", "duplicate"):
                continue
            cost += CUT_OFF if fault == "truncated" else 0
            if not state and role[:1] == "s":
                offer("s", cost, place, b"K", (own,))
            for letters, turns in ((b"", ()), (b"I", (f"{ROLE[DUE[state]]}:",))):
                due = DUE[DUE[state]] if letters else DUE[state]
                price = cost + INSERT * len(letters)
                if role[:1] == due:
                    offer(due, price, place, letters + b"K", (*turns, own))
                else:
                    offer(due, price + REROLE, place, letters + b"R", (*turns, f"{ROLE[due]}:{text}"))
        self._follow({state: option for state, option in best.items()
                      if not any(best[other][0] + BEHIND[other, state] < option[0] for other in best if other != state)})

    def _follow(self, chosen: dict[str, tuple]) -> None:
        """Let the survivors go on as chosen, each in its place."""
        heirs = [0] * len(self.survivors)
        for _, place, _, _ in chosen.values():
            heirs[place] += 1
        for (_, _, branch, _), n in zip(self.survivors, heirs):
            if n != 1:
                branch.uses = n
            while not branch.uses:
                branch = branch.before
                branch.uses -= 1
        found = []
        for state, (cost, place, letters, turns) in sorted(chosen.items(), key=lambda x: x[1][1:3]):
            before, _, branch, digest = self.survivors[place]
            if heirs[place] > 1:
                branch, digest = _Branch(branch), digest.copy()
            branch.letters += letters
            for turn in turns:
                digest.update((f"\n{turn}" if before else turn).encode("utf-8", "surrogatepass"))
                before = state
            found.append((state, cost, branch, digest))
        self.survivors = found
        if self.root.uses == 1:
            self._settle()

    def _settle(self) -> None:
        """Move the edits that all survivors share to ``audit``."""
        line = [self.survivors[0][2]]
        while line[-1].before is not self.root:
            line.append(line[-1].before)
        while line and self.root.uses == 1:
            shared = line.pop()
            self.audit += shared.letters
            shared.letters = bytearray()
            if line:
                self.root, shared.before = shared, None

    def finish(self) -> tuple[int, str, str]:
        """Cost, letters of all edits, and the SHA-256 of the repaired turns."""
        cost, _, state, branch, digest = min((cost + INSERT * MISSING[state], place, state, branch, digest)
                                             for place, (state, cost, branch, digest) in enumerate(self.survivors))
        open_edits = []
        while branch is not self.root:
            open_edits.append(branch.letters)
            branch = branch.before
        letters = b"".join([bytes(self.audit), *reversed(open_edits), b"I" * MISSING[state]])
        for _ in range(MISSING[state]):
            state = DUE[state]
            digest.update(f"\n{ROLE[state]}:".encode())
        return cost, letters.decode(), digest.hexdigest()


class _Conversation:
    """The counts and the repair of one conversation, turn by turn."""

    def __init__(self) -> None:
        self.repair, self.faults, self.illegal = Repair(), dict.fromkeys(FAULTS, 0), 0
        self.first = self.last = self.role = None
        self.numbers = 0

    def add(self, number: int | None, role: str, text: str, fault: str | None) -> None:
        if fault:
            self.faults[fault] += 1
        if self.role is not None and self.role + role[:1] not in LEGAL:
            self.illegal += 1
        self.role = role[:1]
        if number is not None and number != self.last:
            self.first = number if self.first is None else self.first
            self.last, self.numbers = number, self.numbers + 1
        self.repair.add(role, text, fault)

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, *self.repair.finish()


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None, key: str = "conv_id", turn: str = "turn",
                         role: str = "role", text: str = "text") -> DataFrame:
    """Find what is wrong with each conversation and the cheapest edits that mend it: one row per conversation.

    A turn may be blank, a duplicate (role and text stood earlier) or truncated
    (it doesn't end in ``.``, ``!`` or ``?``); the first fault that holds is counted.
    ``gaps`` counts missing turn numbers and ``illegal`` neighbouring roles that don't
    follow each other. ``audit`` has a letter per edit: Keep, Rerole, Delete,
    Insert; of equally cheap repairs the one whose letters come first is taken. ``repaired_sha256`` is the hash of
    the repaired turns as ``role:text``, one per line.

    Each conversation is read in order by one task, as a hash of its text has
    to be, but it is streamed: memory holds a byte per edit and no texts.

    Null turn numbers come first; turns with one number are ordered by role and
    text. A null role or text counts as a single space. A null key is a conversation of its own. Keys of ``conversations``
    without turns, and conversations without turns left, get zeros, an empty
    audit and the hash of nothing. An empty table gives no rows.
    """
    rows = turns.select(F.col(key).alias("key"), F.col(turn).cast("bigint").alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"),
                        F.coalesce(text, F.lit(" ")).alias("text")).repartition("key")
    again = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn"))
    ending = F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1))
    fault = (F.when(ending == "", FAULTS[0]).when(F.col("again") > 1, FAULTS[1])
             .when(~ending.isin(".", "!", "?"), FAULTS[2]))
    ordered = (rows.withColumn("again", again).withColumn("fault", fault)
               .sortWithinPartitions("key", "turn", "role", "text", "again").select("key", "turn", "role", "text", "fault"))
    names = ["key", *[field.split()[0] for field in RESULT.split(", ")]]

    def mend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, current = None, None
        for batch in batches:
            done, kind = [], batch.schema.field(0).type
            for of, *fields in zip(*[column.to_pylist() for column in batch.columns]):
                if current is None or of != now:
                    if current is not None:
                        done.append((now, *current.result()))
                    now, current = of, _Conversation()
                current.add(*fields)
            if done:
                yield _batch(done, kind)
        if current is not None:
            yield _batch([(now, *current.result())], kind)

    def _batch(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        own, *others = zip(*rows)
        return pa.RecordBatch.from_arrays([pa.array(own, kind), *map(pa.array, others)], names)

    found = ordered.mapInArrow(mend, f"key {rows.schema['key'].dataType.simpleString()}, {RESULT}")
    if conversations is not None:
        every = conversations.select(F.col(key).alias("of")).distinct()
        found = every.join(found, F.col("of").eqNullSafe(F.col("key")), "left").drop("key").withColumnRenamed("of", "key")
        found = found.fillna(0, names[1:-2]).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found.select(F.col("key").alias(key), *names[1:])
