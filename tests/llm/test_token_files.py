"""Token files and their Elias-Fano coded boundaries: exact round trips."""

from __future__ import annotations

import os
from uuid import uuid4

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orchard.llm.elias_fano import EliasFano, encode
from orchard.llm.token_files import TokenFile, read_token_files, write_token_files
from orchard.session import checkpoint_dir

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 50), max_size=2000))
def test_rising_numbers_come_back(values):
    values = sorted(values)
    coded = EliasFano(encode(np.array(values, np.uint64)))
    assert coded.to_numpy().tolist() == values
    assert [coded[i] for i in range(len(values))] == values


def test_boundaries_take_few_bits():
    ends = np.cumsum(np.random.default_rng(1).integers(1, 4000, 100_000))
    data = encode(ends)
    assert len(data) * 8 / len(ends) < 2 + np.log2(ends[-1] / len(ends)) + 0.2
    coded = EliasFano(data)
    assert all(coded[i] == ends[i] for i in range(0, len(ends), 997))


def test_a_far_step_is_found():
    values = np.concatenate((np.arange(700), np.arange(700) + 10_000_000))
    coded = EliasFano(encode(values))
    assert [coded[i] for i in (0, 511, 512, 699, 700, 1399)] == [values[i] for i in (0, 511, 512, 699, 700, 1399)]


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: odd spaces, combining marks, control characters, a special token's text, and a very long text."""
    return [(5, "The cat's  mat.\nÉté ́x à\tb c\x1cd"), (-3, None), (7, ""), (7, "twice"), (2**62, "<|endoftext|>x <|endof text|>"), (None, "no key"),
            (9, "long " * 400_000 + "end"), (1, " \n \n"), (-(2**62), "ΑΣ Σ. 한글 한 12 3 'll")]


def test_files_hold_what_the_tokenizer_says(spark, texts):
    path = f"{checkpoint_dir(spark)}/{uuid4().hex}"
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").selectExpr("*", "1 as task", "2 as key", "'x' as ids").repartition(5)
    write_token_files(docs, path, TOKENIZER, end_id=2, file_tokens=1000)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    wanted = sorted((key is not None, key or 0, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (2,)) for key, text in texts)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    found = [(r.key is not None, r.key or 0, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows]
    assert sorted(found) == wanted and [f[:2] for f in found] == [w[:2] for w in wanted]
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(len(rows))]
    assert spark.read.parquet(f"{path}/index").count() > 1


def test_one_document_is_read_in_place(spark):
    path = f"{checkpoint_dir(spark)}/{uuid4().hex}"
    write_token_files(spark.range(0, 3000, 3).selectExpr("id", "concat('a ', id) as body"), path, TOKENIZER, end_id=2, key="id", text="body")
    files = [TokenFile(bytes(r.content)) for r in spark.read.format("binaryFile").load(f"{path}/files").where("length > 1").collect()]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    found = [f.tokens(i).tolist() for f in files if (i := f.find(1500)) is not None]
    assert found == [[*tokenizer.encode("a 1500").ids, 2]]
    assert all(f.find(1501) is None for f in files)


def test_empty_table(spark):
    path = f"{checkpoint_dir(spark)}/{uuid4().hex}"
    write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), path, TOKENIZER, end_id=2)
    assert read_token_files(spark, path).count() == 0
