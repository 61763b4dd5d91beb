import hashlib
import random
import re

from gridcast.llm.private_data import KINDS, find_spans, redact

# All values below are made up for the tests.
TEXTS = {
    1: "Write to a.b@mail.example.org, or ring +1 (555) 010-9999.", 2: "é 10.0.0.1 and 300.1.1.1", 3: "card 4111 1111 1111 1111",
    4: "card 4111 1111 1111 1112", 5: None, 6: "", 7: "a@b.c_x@d.e", 8: "1 " * 30000, 9: "a" * 50000 + "@", 10: "no data here",
}


def test_certain_kinds_and_positions(documents):
    docs = documents(list(TEXTS.items()), extra=("kind", "found"))
    found = {r.doc_id: [(KINDS[x.kind].name, (TEXTS[r.doc_id] or "")[x.start:x.end]) for x in r.spans] for r in find_spans(docs, docs["doc_id"]).collect()}
    assert found == {1: [("email", "a.b@mail.example.org"), ("phone", "+1 (555) 010-9999")], 2: [("ip", "10.0.0.1")],
                     3: [("card", "4111 1111 1111 1111")], 4: [], 5: [], 6: [], 7: [("email", "a@b.c"), ("email", "_x@d.e")], 8: [], 9: [], 10: []}


def by_hand(text):
    """The certain spans of a text, by plain patterns and checks."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(re.sub(r"\D", "", v)) <= 19 and luhn(re.sub(r"\D", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub(r"\D", "", v)) <= 15)}
    return {(name, m.start(), m.end()) for name, (pattern, check) in checks.items() for m in re.finditer(pattern, text) if check(m.group())}


def test_certain_spans_of_random_texts(documents):
    draw = random.Random(8)
    parts = ["a", "Z", "@", "@b.c", ".", "-", " ", "+", "1", "42", "7.7.7", "255", "4111 1111 1111 1111", "(0)", "é", "😀", "\n", "%"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(1500)]
    docs = documents(texts)
    for r in find_spans(docs, docs["doc_id"]).collect():
        assert {(KINDS[x.kind].name, x.start, x.end) for x in r.spans if KINDS[x.kind].certain} == by_hand(texts[r.doc_id]), texts[r.doc_id]


def test_long_numbers_do_not_hide_secrets(documents):
    rows = [f"order {4111111111111111 + i} was sent" for i in range(400)] + [f'token = "{hashlib.sha1(bytes([i])).hexdigest()}"' for i in range(40)]
    docs = documents(rows)
    found = {r.doc_id: [KINDS[x.kind].name for x in r.spans] for r in find_spans(docs, docs["doc_id"]).collect()}
    assert all("secret" not in found[i] for i in range(400))
    assert all(found[i] == ["secret"] for i in range(400, 440))


def test_redaction_keeps_everything_else(documents):
    docs = documents([*TEXTS.items(), *((100 + i, f'token = "{i:032x}" stays out') for i in range(20))])
    texts = {r.doc_id: r.text for r in redact(docs).collect()}
    assert redact(docs).columns == docs.columns
    assert texts[1] == "Write to [email], or ring [phone]." and texts[10] == TEXTS[10] and texts[5] is None
    assert all(re.fullmatch(r'token = "\[secret\]" stays out', texts[100 + i]) for i in range(20))


def test_empty_table(documents):
    assert redact(documents([])).count() == 0
