"""Token files read back by document and by sequence."""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.documents import random_texts, table
from tidewatch.llm import token_files


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@lru_cache
def tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary)


def plain_ids(vocabulary: str, text: str | None) -> list[int]:
    return [*tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids, 2]


@pytest.mark.parametrize("length,id_type", [(8, "uint32"), (2048, "uint16")])
def test_documents_come_back_whole_and_in_order(spark, tmp_path, vocabulary, length, id_type):
    texts = random_texts(150)
    folder = (tmp_path / "tokens").as_uri()
    token_files.write_documents(table(spark, texts).repartition(5), vocabulary, folder, length, id_type=id_type)
    got = sorted((r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_documents(spark, folder).collect())
    ids = [plain_ids(vocabulary, t) for t in texts]
    starts = np.cumsum([0, *map(len, ids)]).tolist()
    assert got == [(i, starts[i], x) for i, x in enumerate(ids)]

    sequences = token_files.TokenFolder(folder)
    read = [sequences[i] for i in range(len(sequences))]
    assert {len(x) for pair in read for x in pair} == {length}
    assert [i for x, mask in read for i in x.filter(mask).to_pylist()] == [i for x in ids for i in x]
    before = pa.total_allocated_bytes()
    views = [sequences[i] for i in range(len(sequences))]
    assert pa.total_allocated_bytes() - before < length and len(views) == len(sequences)
    with pytest.raises(IndexError):
        sequences[len(sequences)]


def test_odd_tables(spark, tmp_path, vocabulary):
    token_files.write_documents(table(spark, []), vocabulary, str(tmp_path / "none"))
    assert token_files.read_documents(spark, str(tmp_path / "none")).count() == 0 and len(token_files.TokenFolder(str(tmp_path / "none"))) == 0
    repeated = table(spark, ["b", None], [(0, "b", "", 0, "", ""), (0, "a", "", 0, "", ""), (None, "c", "", 0, "", "")])
    token_files.write_documents(repeated, vocabulary, str(tmp_path / "odd"))
    got = sorted((r.start, r.doc_id) for r in token_files.read_documents(spark, str(tmp_path / "odd")).collect())
    assert got == [(0, None), (2, 0), (4, 0), (6, 0), (8, 1)]


def test_ids_that_do_not_fit_are_refused(tmp_path):
    out = token_files.SequenceFile(pa.OSFile(str(tmp_path / "x.arrow"), "wb"), 4, pa.uint16())
    with pytest.raises(ValueError, match="70000"):
        out.add(1, np.array([1, 70_000], "<u4"))
