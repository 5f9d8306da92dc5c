import hashlib
import random
import re
from collections import defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from surgewatch.llm.turns import Repair, repair_conversations, report_conversations

SOUND = re.compile("(s?(ua)+)?")
SCHEMA = "conv_id bigint, turn bigint, role string, text string, step int, `a.b` int"


def cheapest(rows):
    """Try every edit of every turn: (initial, must go, truncated) each."""
    best = None
    ways = [("", "", 0)]  # edits, initials, cost
    for initial, must_go, truncated in rows:
        grown = []
        for edits, roles, cost in ways:
            for inserted in ("", "u", "a", "ua", "au"):
                e, r, c = edits + "I" * len(inserted), roles + inserted, cost + 5 * len(inserted)
                grown.append((e + "D", r, c + 2))
                if not must_go:
                    grown += [(e + "K", r + initial, c + 5 * truncated)]
                    grown += [(e + "R", r + x, c + 1 + 5 * truncated) for x in "ua"]
        ways = [w for w in grown if re.fullmatch("s?(ua)*u?", w[1])]
    for edits, roles, cost in ways:
        for inserted in ("", "a"):
            if SOUND.fullmatch(roles + inserted):
                found = (cost + 5 * len(inserted), edits + "I" * len(inserted))
                best = min(best or found, found)
    return best


def repaired(rows):
    letters = []
    repair = Repair(lambda edit, *_: letters.append(edit))
    for turn, (initial, must_go, truncated) in enumerate(rows):
        repair.add(turn, initial, "", must_go, truncated)
    return repair.end(), "".join(letters)


TURN = st.tuples(st.sampled_from("suax"), st.booleans(), st.booleans())


@settings(max_examples=300, deadline=None)
@given(st.lists(TURN, max_size=4))
def test_the_repair_is_the_cheapest_and_first_of_all(rows):
    assert repaired(rows) == cheapest(rows)


def test_a_long_conversation_keeps_few_open_steps():
    dice, written, longest = random.Random(1), 0, 0

    def write(*_):
        nonlocal written
        written += 1

    repair = Repair(write)
    for turn in range(20_000):
        repair.add(turn, "ua"[turn % 2] if dice.random() < 0.9 else "s", "", dice.random() < 0.1, dice.random() < 0.1)
        longest = max(longest, turn - written)
    repair.end()
    assert longest < 200


def expected(rows):
    """Report on made-up turns with plain loops; rows are in input order."""
    held = defaultdict(list)
    for row in rows:
        held[row[0]].append(row[1:4])
    out = {}
    for key, turns in held.items():
        turns.sort(key=lambda r: (r[0] is not None, r[0] or 0))
        faults, seen, given_ = [], set(), []
        for _, role, text in turns:
            last = (text or "").rstrip(" \t\n\x0b\x0c\r")[-1:]
            faults.append("blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated")
            seen.add((role, text))
            given_.append(((role or " ")[:1], faults[-1] in ("blank", "duplicate"), faults[-1] == "truncated"))
        numbers = {t for t, _, _ in turns if t is not None}
        cost, audit = cheapest(given_)
        kept, at, last = [], 0, ""
        for edit in audit:
            role = "assistant" if last == "u" else "user"
            if edit != "I":
                _, own, text = turns[at]
                at += 1
            if edit != "D":
                kept.append((own if edit == "K" else role) + ":" + ("" if edit == "I" else text))
                last = kept[-1][0]
        pairs = [a[0] + b[0] for a, b in zip(given_, given_[1:])]
        out[key] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
                    sum(p not in ("su", "ua", "au") for p in pairs), cost, audit, hashlib.sha256("\n".join(kept).encode()).hexdigest())
    return out


def test_reports_match_plain_loops(spark):
    # Made-up chat turns with missing values, repeats and ties.
    dice = random.Random(9)
    texts = ["Yes.", "Why?", "and then", "", None, " \t\n", "Sure! ", "No.", "x" * 5000 + "."]
    rows = [(dice.choice([None, *range(60)]), dice.choice([None, 0, 1, 2, 3, 7]), dice.choice(["user", "assistant", "system", None, ""]),
             dice.choice(texts), 0, 0) for _ in range(230)]
    rows = [r for i, r in enumerate(rows) if sum(r[0] == other[0] for other in rows[:i]) < 5]
    turns = spark.createDataFrame(rows, SCHEMA)
    assert {r[0]: tuple(r[1:]) for r in report_conversations(turns).collect()} == expected(rows)

    edits = defaultdict(list)
    for r in repair_conversations(turns).orderBy("conv_id", "step").collect():
        edits[r.conv_id].append(r)
    assert {k: "".join(r.edit for r in v) for k, v in edits.items()} == {k: v[6] for k, v in expected(rows).items()}
    for held in edits.values():
        assert SOUND.fullmatch("".join(r.role[0] for r in held if r.edit != "D"))


def test_an_empty_table_gives_no_rows(spark):
    turns = spark.createDataFrame([], SCHEMA)
    assert report_conversations(turns).count() == repair_conversations(turns).count() == 0
