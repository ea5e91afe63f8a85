"""Repairs of made-up conversations against a search through all edits."""

import hashlib
import heapq
import random

from tidemark.llm import conversation_repair as repair


def search(turns: str) -> tuple[int, str]:
    """The cheapest edits, first in alphabetical order, by trying them in order of cost and letters."""
    heap, seen = [(0, "", 0, repair.START)], set()
    while heap:
        cost, letters, i, state = heapq.heappop(heap)
        if i == len(turns) and state in (repair.START, repair.ASSISTANT):
            return cost, letters
        if (i, state) in seen:
            continue
        seen.add((i, state))
        if i < len(turns):
            for letter, more, to in repair.options(turns[i], state):
                heapq.heappush(heap, (cost + more, letters + letter, i + 1, to))
        heapq.heappush(heap, (cost + repair.INSERT, letters + "I", i, repair.DUE[state]))


def test_edits_equal_a_search():
    draw = random.Random(1)
    turns = ["".join(draw.choices("suaoSUAOx", k=draw.randint(0, 13))) for _ in range(3000)] + ["ua" * 3000 + "u"]
    found = [(cost, audit) for cost, audit, _, _ in repair.cheapest_edits(turns)]
    assert found == [search(t) for t in turns]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_with_every_fault(spark, monkeypatch):
    monkeypatch.setattr(repair, "GATHERED", 3)  # so that symbols are gathered in several parts
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."),
        (2, 5, "assistant", "Yes."), (2, 2, "user", " \t"), (2, 2, "user", "cut sho"), (2, 2, "user", "cut sho"),
        (3, None, None, "No!"), (3, 1, "user", None),
        (None, 1, "user", "lost."),
        (4, 1, "user", "Hi."), (4, 2, "user", "Hello?"), (4, 3, "tool", "42."), (4, 4, "user", "Ah!\n"), (4, 9, "assistant", "Bye.")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, id string")
    every = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 7, 7, None)], "conv_id long")
    found = {r.id: tuple(r)[1:] for r in repair.audit_conversations(df, every).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.\nuser:Why?\nassistant:So.")),
        2: (2, 1, 1, 1, 2, 7, "DKDK", sha("user:cut sho\nassistant:Yes.")),
        3: (0, 1, 0, 0, 1, 6, "DD", sha("")),
        4: (4, 0, 0, 0, 3, *search("uuoua"), sha("user:Hi.\nassistant:\nuser:Hello?\nassistant:42.\nuser:Ah!\n\nassistant:Bye.")),
        7: (0, 0, 0, 0, 0, 0, "", sha(""))}
    assert repair.audit_conversations(df.limit(0)).count() == 0


def test_turns_after_repair(spark):
    rows = [(1, 1, "assistant", "First."), (1, 2, "user", "More"), (1, 3, "bot", "Sure.")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    _, turns = repair.repair_turns(df)
    assert [r.turn for r in turns.orderBy("position").collect()] == ["user:\nassistant:First.", "user:More", "assistant:Sure."]
