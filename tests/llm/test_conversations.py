"""Repair of conversations against a plain shortest-path search."""

import hashlib
import heapq
import random

from tallyflow.llm import conversations

FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}


def plain(turns):
    """The cheapest edits and then the first in ASCII order, by Dijkstra's search over (turn, place)."""
    heap, done = [(0, "", 0, 0)], set()
    while heap:
        cost, audit, at, place = heapq.heappop(heap)
        if (at, place) in done:
            continue
        done.add((at, place))
        if at == len(turns) // 2 and place in (0, 3):
            return cost, audit
        ahead = 3 if place == 2 else 2
        heapq.heappush(heap, (cost + 3, audit + "I", at, ahead))
        if at < len(turns) // 2:
            fault, role = turns[2 * at : 2 * at + 2]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, place))
            if fault in "kt":
                more = 3 * (fault == "t")
                heapq.heappush(heap, (cost + more + 3, audit + "R", at + 1, ahead))
                if (place, role) in FOLLOWS:
                    heapq.heappush(heap, (cost + more, audit + "K", at + 1, FOLLOWS[place, role]))


def drawn(r, n):
    return "".join(r.choice("kkktbd") + r.choice("uuaas-") for _ in range(n))


def test_search_equals_shortest_path():
    r = random.Random(3)
    for _ in range(3000):
        turns = drawn(r, r.randint(0, 9))
        cut = 2 * r.randint(0, len(turns) // 2)
        for parts in ([turns], [turns[:cut], turns[cut:]]):
            ends = [{entry: conversations.cheapest_edits(p, entry) for entry in range(4)} for p in parts]
            assert conversations.joined_edits(ends) == plain(turns)


def report(spark, rows):
    table = spark.createDataFrame([(*r, "clash") for r in rows], "conv_id long, turn long, role string, text string, audit string")
    return {r.conv_id: r for r in conversations.conversation_report(table).collect()}


def test_made_up_conversations(spark):
    # Chats made up for this test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 1, "assistant", "Yes."),
        (3, 5, "user", "What"), (3, None, None, "Who?"), (3, 8, "user", "  \n"), (3, 8, "user", None),
        (None, 1, "user", "Same."), (None, 1, "user", "Same."), (None, 2, "assistant", "Same."),
    ]
    got = report(spark, rows)
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    values = lambda r: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
    assert values(got[1]) == (0, 0, 0, 0, 0, 0, "KK", digest("user:Hi.", "assistant:Hello!"))
    assert values(got[2]) == (0, 0, 0, 0, 1, 3, "KIK", digest("system:Be kind.", "user:", "assistant:Yes."))
    assert values(got[3]) == (2, 2, 0, 1, 3, 16, "DDDD", digest(""))
    assert values(got[None]) == (0, 0, 1, 0, 1, 4, "KDK", digest("user:Same.", "assistant:Same."))
    assert report(spark, []) == {}


def test_long_conversation_is_searched_in_slices(spark):
    r = random.Random(8)
    rows = [(7, i, r.choice(["user", "assistant", "system", "tool"]), f"Line {i}" + r.choice(["", ".", "!"])) for i in range(700)]
    turns = "".join(("k" if t[-1] in ".!" else "t") + (role[0] if role[0] in "sua" else "-") for _, _, role, t in rows)
    got = report(spark, rows + [(i, 0, "user", "One.") for i in range(100, 160)])
    assert (got[7].cost, got[7].audit) == plain(turns)
    assert all((got[i].cost, got[i].audit) == (3, "KI") for i in range(100, 160))
