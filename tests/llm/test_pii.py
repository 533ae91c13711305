"""Strict spans against their plain patterns; votes and reliabilities on made-up texts.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tidewater.llm import pii
from tidewater.session import fresh_dir

PLAIN = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def brute(text):
    found = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
            good = (
                True,
                all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else True,
                12 <= len(digits) <= 19 and sum(doubled) % 10 == 0,
                9 <= len(digits) <= 15,
            )[kind]
            if good:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", "@", ".", "-", "+", " ", "(", "1", "25", "300", "4111 1111", "0000000", "é", "😀", "\n"]), max_size=25))
def test_strict_spans(parts):
    text = "".join(parts)
    assert sorted(pii.strict_spans(text)) == brute(text)


def test_reliabilities_follow_agreement():
    # The first two labelers mostly agree; the third votes at random. Its vote must matter little.
    votes, counts = [], []
    for a in (0, 2):
        for b in (0, 2):
            for c in (0, 2):
                votes.append(a * 9 + b * 3 + c)
                counts.append(450.0 if a == b else 50.0)
    truth = pii.estimate_truth(np.zeros(8, int), np.array(votes), np.array(counts))
    of = dict(zip(votes, truth))
    assert of[26] > 0.9 and of[24] > 0.9 and of[0] < 0.1 and of[2] < 0.1


def test_whole_table(spark):
    key = "AKIA" + "Q7ZT3MBW9XKD2LPV"
    rows = [(i, f"Please call us by phone: 030 5550 {1000 + i} or write to user{i}@example.com today", "x") for i in range(60)]
    rows += [(100 + i, f"secret token={key}{i} in the config", "x") for i in range(40)]
    rows += [(200 + i, f"see order 1234 56 78{i} of section 3, version 1.2.{i}", "x") for i in range(60)]
    rows += [(300, None, None), (301, "", "x"), (302, "nothing here " * 50_000 + "a@b.cd", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string")
    found = [r.asDict(True) for r in pii.personal_data(docs, fresh_dir(spark, "pii")).collect()]
    assert len(found) == len(rows)
    kinds = {r["doc_id"]: {s["kind"] for s in r["personal"]} for r in found}
    assert all(pii.EMAIL in kinds[i] and pii.PHONE in kinds[i] for i in range(60))
    assert all(pii.SECRET in kinds[100 + i] for i in range(40))
    assert not any(kinds[200 + i] for i in range(60)) and not kinds[300] and not kinds[301]
    long = next(r for r in found if r["doc_id"] == 302)["personal"]
    assert [(s["start"], s["end"]) for s in long] == [(650_000, 650_006)]
    assert pii.personal_data(docs.limit(0), fresh_dir(spark, "pii")).count() == 0


def test_addresses_with_very_many_zeros():
    text = "0" * 5000 + "1.0.0.255 and 1.2.3.256"  # made up: more digits than Python turns into a number
    assert [s for s in pii.strict_spans(text) if s[1] == pii.IP] == [(0, pii.IP, 5009)]
