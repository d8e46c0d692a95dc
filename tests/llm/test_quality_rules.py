import re
from collections import Counter

from kurate.llm import quality_rules as q

PROSE = "The quick brown fox jumps over a lazy dog while seven other animals watch from under an old tree near the river."


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    covered = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines, seen, repeated = (text or "").split("\n"), set(), 0
    for line in lines:
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(covered)


def test_measures_match_a_plain_count(documents):
    loop = " ".join(str(i % 11) for i in range(200))
    texts = [None, "", " \n\t", PROSE, PROSE + "\n" + PROSE, "a b c d e f g h " * 3, "é ü x\x0by\x1cz", "x\n\nx\nx \nx", loop, "a " * 50_000, "#|$ " * 9]
    rows = q.judge(documents(texts), reported=q.MEASURES).orderBy("doc_id").collect()
    assert [tuple(r[m] for m in q.MEASURES) for r in rows] == [plain_measures(t) for t in texts]
    assert {r.score for r in rows} == {"kept"}


def test_order_changes_no_verdict(documents):
    texts = [PROSE, "short", "word " * 40, PROSE.upper(), PROSE.replace(" ", "## "), None]
    docs = documents(texts)
    forward, backward = q.judge(docs), q.judge(docs, rules=q.RULES[::-1])
    for judged in (forward, backward):
        kept = {r.doc_id for r in judged.where("rejected_by IS NULL").collect()}
        assert kept == {0}
    assert q.keep_good(docs).columns == docs.columns and q.keep_good(docs).count() == 1


def test_rules_run_by_rejections_for_their_cost(documents):
    slow = q.Rule("slow", lambda t: sum(range(20_000)) < 0)
    useful = q.Rule("useful", lambda t: True)
    assert [r.name for r in q.order_rules(documents([PROSE] * 20), (slow, useful))] == ["useful", "slow"]


def test_empty_table(empty_documents):
    assert q.judge(empty_documents).count() == 0
