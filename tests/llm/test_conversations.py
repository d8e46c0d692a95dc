import hashlib
import random
import re
from collections import Counter
from itertools import product

import pytest

from kurate.llm import conversations
from kurate.llm.edit_grammar import LETTERS, Grammar, learn

WORD = r"[^\x20\x09-\x0D]"


def edits_of(letter):
    yield "D", 4, ""
    if letter not in "bd":
        extra = 3 if letter.isupper() else 0
        yield "K", extra, letter.lower()
        yield "R", extra + 3, "u"
        yield "R", extra + 3, "a"


def brute_force(letters, longest_insertion=2):
    """Every way to edit and insert, checked against the pattern."""
    inserted = [("I" * n, 3 * n, "".join(r)) for n in range(longest_insertion + 1) for r in product("ua", repeat=n)]
    ways = {("", ""): 0}
    for letter in [*letters, None]:
        following = {}
        for (audit, roles), cost in ways.items():
            for more, price, new in inserted:
                for edit, own, role in edits_of(letter) if letter else [("", 0, "")]:
                    # Deleting everything is allowed, so nothing dearer is followed.
                    if cost + price + own <= 4 * len(letters) and re.fullmatch("s?(ua)*u?", roles + new + role):
                        key = (audit + more + edit, roles + new + role)
                        following[key] = min(cost + price + own, following.get(key, 99))
        ways = following
    return min((cost, audit) for (audit, roles), cost in ways.items() if re.fullmatch("(s?(ua)+)?", roles))


@pytest.fixture(scope="module")
def grammar():
    draw = random.Random(2)
    texts = ["ua" * 40, "sua" * 3] + ["".join(draw.choice("uauaUAsbdo") for _ in range(20)) for _ in range(30)]

    def pairs(grammar):
        return Counter(pair for t in map(grammar.compress, texts) for pair in zip(t, t[1:]))

    return learn(pairs)


def test_repairs_are_the_cheapest_and_first(grammar):
    assert len(grammar.matrices) > len(LETTERS) + 5
    draw = random.Random(3)
    for letters in ["", "s", "a", "ua", "uauaua", "ssuu"] + ["".join(draw.choice(LETTERS + "ua") for _ in range(draw.randrange(1, 5))) for _ in range(40)]:
        found = grammar.repair(letters)
        assert (found.cost, found.rope) == brute_force(letters), letters
        assert Grammar().repair(letters) == found


def test_a_very_long_conversation(grammar):
    draw = random.Random(6)
    for letters in ("u" * 20_000, "".join(draw.choice(LETTERS) for _ in range(5_000))):
        assert Grammar().repair(letters) == grammar.repair(letters)
    assert grammar.repair("u" * 20_000) == (30_000, "KR" * 10_000)


def plain_report(rows):
    """The faults, letters and rows of one conversation, by the definition."""
    rows = sorted(((t is not None, t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0], r[1] or 0, r[2].encode(), r[3].encode()))
    letters, seen = "", set()
    for _, _, role, text in rows:
        ends = re.findall(WORD, text)
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters += "b" if not ends else "d" if (role, text) in seen else letter if ends[-1] in ".!?" else letter.upper()
        seen.add((role, text))
    roles = [r[2][:1] for r in rows]
    turns = {r[1] for r in rows if r[0]}
    cost, audit = brute_force(letters)
    lines, after, at = [], "", 0
    for edit in audit:
        expected = "a" if after and after[-1] == "u" else "u"
        role, text = {"u": "user", "a": "assistant"}[expected], ""
        if edit != "I":
            _, _, old, own = rows[at]
            at += 1
            if edit == "D":
                continue
            text, role = own, old if edit == "K" else role
        after += role[0]
        lines.append(f"{role}:{text}")
    return (
        max(turns) - min(turns) + 1 - len(turns) if turns else 0, letters.count("b"), letters.count("d"), sum(x.isupper() for x in letters),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_reports_and_repaired_texts_match_the_definition(spark):
    # Chat turns made up for the test.
    draw = random.Random(4)
    texts = ["Hello.", "Why?", "cut off", "cut off \t", "", " \n", None, "No!  ", "\xa0", "É é."]
    talks = {}
    for conv_id in [None, *range(60)]:
        talks[conv_id] = [
            (draw.choice([None, *range(7)]), draw.choice(["user", "assistant", "assistant", "system", "tool", "", None]), draw.choice(texts))
            for _ in range(draw.randrange(1, 5))
        ]
    rows = [(c, *r, "x") for c, talk in talks.items() for r in talk]
    draw.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    report, repaired = conversations.repair(table)
    hashes = {r.conv_id: r.sha256 for r in conversations.digests(repaired).collect()}
    found = {r.conv_id: (*r[1:], hashes.get(r.conv_id, hashlib.sha256().hexdigest())) for r in report.collect()}
    assert found == {c: plain_report(talk) for c, talk in talks.items()}


def test_no_messages_give_no_rows(spark):
    report, repaired = conversations.repair(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert report.count() == repaired.count() == conversations.digests(repaired).count() == 0
