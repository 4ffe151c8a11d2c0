"""The order in which a mix is read, on sources made up for the test."""

from __future__ import annotations

from collections import Counter

import pytest

from orchard.llm import mixing


@pytest.mark.parametrize("sent", [0, 500_000])
def test_every_tenth_has_the_proportions_of_the_whole(spark, monkeypatch, sent):
    monkeypatch.setattr(mixing, "MAX_SENT_SOURCES", sent)
    sizes = {"large": 12_000, "middle": 5000, "small": 3000}
    rows = spark.createDataFrame([(f"{s}{i}", s, "one two three") for s, n in sizes.items() for i in range(n)], "doc_id string, source string, text string")
    found = mixing.mix_sources(rows, target_entropy=1.0, max_repeats=1.7).select("doc_id", "source", "mix_pass", "mix_block").collect()
    whole = Counter(r.source for r in found)
    assert whole["large"] == 12_000 and 1.6 < whole["small"] / 3000 < 1.75 and len({r.doc_id for r in found}) == 20_000
    ordered = sorted(found, key=lambda r: r.mix_block)
    assert 0 <= ordered[0].mix_block and ordered[-1].mix_block <= 1 << 20
    for k in range(10):
        part = Counter(r.source for r in ordered[k * len(ordered) // 10 : (k + 1) * len(ordered) // 10])
        for source, n in whole.items():
            assert abs(part[source] / part.total() - n / whole.total()) < 0.05
    again = {(r.doc_id, r.mix_pass) for r in found}
    assert len(again) == len(found) and all((d, 0) in again for d, _ in again)
