"""Repairs of made-up conversations against a search over all edits."""
import hashlib
import heapq
import random
import re

from sluice.llm.chat_repair import ROLES, cheapest_edits, conversation_digests, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, conv string, place int"


def best_edits(symbols):
    """Cheapest edits by uniform-cost search; the pattern is checked on the whole repaired sequence."""
    heap, done = [(0, "", 0, "")], set()
    while heap:
        cost, letters, i, roles = heapq.heappop(heap)
        if i == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, letters
        state = (i, roles if len(roles) < 2 else "s" * (roles[0] == "s") + roles[-1] * 2)
        if (state, letters) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add((state, letters))
        for role in "ua":
            if letters[-2:] != "II":
                heapq.heappush(heap, (cost + 5, letters + "I", i, roles + role))
        if i < len(symbols):
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, roles))
            if symbols[i] != 8:
                extra = 5 if symbols[i] >= 4 else 0
                heapq.heappush(heap, (cost + extra, letters + "K", i + 1, roles + ROLES[symbols[i] % 4]))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, letters + "R", i + 1, roles + role))


def test_block_tables_find_the_cheapest_edits_with_ties_by_letter():
    rng = random.Random(4)
    assert cheapest_edits(b"") == (0, "")
    for _ in range(300):
        symbols = bytes(rng.choices(range(9), weights=[2, 6, 6, 1, 1, 2, 2, 1, 2], k=rng.randint(1, 7)))
        assert cheapest_edits(symbols) == best_edits(symbols), list(symbols)
    assert cheapest_edits(bytes([1, 2]) * 100_000) == (0, "K" * 200_000)


def test_conversations_are_reported_and_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Yes?"),
        (2, 3, "user", "Hi."), (2, 3, "user", "Hi."), (2, 7, "assistant", "No stop"), (2, 8, "user", " \t"), (2, 9, "assistant", "Bye!"),
        (3, None, None, None), (3, None, "user", "Alone."), (None, 1, "assistant", "First."), (None, 2, "assistant", "Second."), (4, 1, "tool", "x."),
    ]
    turns = spark.createDataFrame([(*r, "clash", 3) for r in rows], SCHEMA)
    report = repair_report(turns)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (3, 1, 1, 1, 1, 6, "KDDDK"), 3: (0, 1, 0, 0, 1, 4, "DD"), None: (0, 0, 0, 0, 1, 1, "RK"), 4: (0, 0, 0, 0, 0, 2, "D")}
    repaired = repaired_turns(turns, report)
    said = {}
    for r in repaired.collect():
        said.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert said == {1: ["system:Be kind.", "user:Hi.", "assistant:Yes?"], 2: ["user:Hi.", "assistant:Bye!"], None: ["user:First.", "assistant:Second."]}
    assert {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()} == {c: hashlib.sha256("\n".join(t).encode()).hexdigest() for c, t in said.items()}


def test_a_conversation_of_many_turns_streams_through(spark):
    turns = spark.range(100_000).selectExpr("1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('turn ', id div 4, '.') AS text")
    report = repair_report(turns)
    row = report.first()
    assert (row.duplicate, row.cost, len(row.audit)) == (50_000, 100_000, 100_000)
    assert repaired_turns(turns, report).count() == 50_000
    assert repair_report(turns.limit(0)).isEmpty()
