import random
import re

from gridcast.llm.quality_rules import filter_by_rules, host_rates


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_measures_match_a_direct_count(documents):
    draw = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "a b c d e f g h " * 2, "x " * 30, "é ü\né ü\n\n\n<b>&|"]
    for _ in range(60):
        texts.append("".join(draw.choice(["a", "b", "ü"]) + draw.choice([" ", "\n", "  ", "\x0b", "\xa0", "#"]) for _ in range(draw.randrange(60))))
    rows = filter_by_rules(documents(texts, extra=("host", "failed", "n_words"))).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert tuple(r)[1:6] == by_hand(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)


def test_hosts_are_judged_by_their_shrunken_rate(spark, documents):
    good = " ".join(f"w{i}" for i in range(25))
    rows = [(i, "short", "bad") for i in range(50)] + [(100, good, "bad"), (101, good, None), (102, "short", "tiny")]
    rows += [(200 + i, good, f"good{i % 5}") for i in range(100)]
    kept = {r.doc_id: r.kept for r in filter_by_rules(documents(rows)).collect()}
    assert not kept[100] and kept[101] and all(kept[200 + i] for i in range(100))
    rates = {r.host: r.failure_rate for r in host_rates(
        documents(rows).selectExpr("source AS host", "text = 'short' AS failed")).collect()}
    assert 0.5 < rates["bad"] < 1 and rates["tiny"] < 1 and 0 < rates["good0"] < 0.5


def test_empty_table(documents):
    assert filter_by_rules(documents([])).count() == 0
