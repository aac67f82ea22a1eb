import hashlib
import itertools
import random
import re
from collections import defaultdict

from freshviews.llm.conversations import edited_turns, repair_report

SCHEMA = "conv_id long, turn long, role string, text string"
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    found = []
    for i, (_, role, text) in enumerate(turns):
        shown = re.findall(r"[^\x20\x09-\x0D]", text)
        found.append("blank" if not shown else "duplicate" if (role, text) in [t[1:] for t in turns[:i]]
                     else "truncated" if shown[-1] not in ".!?" else None)
    return found


def cheapest(turns):
    """Cost, edits and result of the best repair, from every sequence of edits that could be it."""
    found, kinds, best = faults(turns), "DIKR", None
    waiting = [(0, "", 0, ())]
    limit = 4 * len(turns) + 1
    while waiting:
        cost, audit, at, out = waiting.pop()
        roles = "".join(role[:1] for role, _ in out)
        if cost > limit or not re.fullmatch("s?(ua)*u?", roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            if best is None or (cost, audit) < best[:2]:
                best, limit = (cost, audit, out), cost
        for kind in kinds:
            if kind == "I":
                waiting += [(cost + 3, audit + kind, at, (*out, (name, ""))) for name in NAMES.values()]
            elif at < len(turns):
                _, role, text = turns[at]
                extra = 3 * (found[at] == "truncated")
                if kind == "D":
                    waiting.append((cost + 4, audit + kind, at + 1, out))
                elif found[at] not in ("blank", "duplicate"):
                    names = [role] if kind == "K" else NAMES.values()
                    waiting += [(cost + extra + 3 * (kind == "R"), audit + kind, at + 1, (*out, (name, text))) for name in names]
    return best


def made_up(rng, n):
    """Made-up conversations with missing, repeated, blank and unfinished turns, and roles in any order."""
    rows = []
    for conv_id in range(n):
        for turn in range(rng.randint(1, 5)):
            rows += [(conv_id, rng.choice([turn, turn, turn + 3, None]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                      rng.choice(["Yes.", "No!", "Why?", "and then", " \n", "", None, f"Turn {turn}. "]))] * rng.choice([1, 1, 1, 2])
    return rows


def expected_report(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn, " " if role is None else role, " " if text is None else text))
    expected = {}
    for conv_id, turns in conversations.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        numbers = [t for t, _, _ in turns if t is not None]
        cost, audit, out = cheapest(turns)
        expected[conv_id] = (
            len(turns), max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
            *(faults(turns).count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(turns)),
            cost, audit, hashlib.sha256("\n".join(f"{role}:{text}" for role, text in out).encode()).hexdigest())
    return expected


def test_repairs_are_the_cheapest(spark):
    rows = made_up(random.Random(11), 150)
    rows += [(None, t, r, x) for _, t, r, x in made_up(random.Random(4), 1)]
    turns = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "'x' AS copy", "1 AS edits", "'y' AS fault").repartition(3)
    assert {r[0]: tuple(r[1:]) for r in repair_report(turns).collect()} == expected_report(rows)


def test_edited_turns_spell_the_report(spark):
    turns = spark.createDataFrame(made_up(random.Random(8), 60), SCHEMA)
    edited = defaultdict(list)
    for r in sorted(edited_turns(turns).collect(), key=lambda r: (r.conv_id, r.position)):
        edited[r.conv_id].append(r)
    for r in repair_report(turns).collect():
        own = edited[r.conv_id]
        assert "".join(t.edit for t in own) == r.audit
        lines = "\n".join(f"{t.role}:{t.text}" for t in own if t.edit != "D")
        assert hashlib.sha256(lines.encode()).hexdigest() == r.repaired_sha256
        assert all((t.former_role != t.role) == (t.edit in "RI") for t in own)


def test_a_conversation_of_many_batches(spark):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(50_001)]
    report = repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.turns, r.gaps, r.illegal, r.cost, r.audit) for r in report] == [(50_001, 0, 0, 3, "K" * 50_001 + "I")]


def test_no_turns(spark):
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
