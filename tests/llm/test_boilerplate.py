"""Boilerplate lines against copied documents, on texts made up for the test."""

from __future__ import annotations

from orchard.llm.line_dedup import remove_spread_lines

LICENSE = "This page may be shared by anyone under the terms that are named at the foot of this site."


def lines(seed: int, n: int) -> list[str]:
    return [f"Line {k} of page {seed} tells about {(seed * 31 + k * 17) % 997} things." for k in range(n)]


def test_boilerplate_goes_whatever_its_share_and_copies_stay(spark):
    pages = {i: [*lines(i, 8), LICENSE] for i in range(30)}
    pages |= {100: ["A short page with a long shared line.", LICENSE], 101: [LICENSE], 102: ["Short.", f"  {LICENSE} "]}
    copied = lines(500, 6)
    copies = {200 + i: copied for i in range(12)}  # exact, then each with a line of its own changed, then each with a line added
    copies |= {300 + i: [*copied[: i % 6], f"Site {i} has changed this line.", *copied[i % 6 + 1 :]] for i in range(12)}
    copies |= {400 + i: [*copied, f"Copied by site {i} on the same day."] for i in range(12)}
    rows = [(i, "\n".join(x), f"s{i % 40}", True) for i, x in (pages | copies).items()] + [(900, None, "s1", True), (901, "", "s2", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string, line boolean")
    found = {r.doc_id: r.text for r in remove_spread_lines(docs).collect()}
    assert len(found) == len(rows) and found[900] is None and found[901] == ""
    for i, x in (pages | copies).items():
        assert found[i] == "\n".join(l for l in x if l.strip() != LICENSE), i
