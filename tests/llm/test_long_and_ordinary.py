"""Very long texts, documents judged on their own, and numbers that are nobody's secret; all made up for the tests."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendlens.llm import line_cleaning, personal_data
from spendlens.llm.chunk_table import byte_bpe_chunks
from spendlens.llm.text_arrays import Texts


def texts_of(*parts: str) -> Texts:
    data = [p.encode() for p in parts]
    return Texts(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


@pytest.mark.parametrize("text", [" " * 2_000_000, "\n" * 2_000_000 + "end", "a" + " " * 1_200_000 + "b", "x" * 2_000_000,
                                  "a \t" * 9 + "\t \r\n" * 300_000 + "\x1c b", "　" * 60_000 + ".", " " * 30_000 + "\n"])
def test_long_runs_are_tokenized(text):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chunks = byte_bpe_chunks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    ids, _ = chunks.token_ids(texts_of("before", text, "after"))
    assert ids.tolist() == [i for t in ("before", text, "after") for i in plain.encode(t, add_special_tokens=False).ids]


def test_neighbours_do_not_change_a_verdict():
    prose = " ".join(f"Word{n} follows word{n + 1}, as ever." for n in range(30))
    parts = [f"{prose}\nMore on privacy pol", "icy as a winter morning! " + prose, f"{prose}\nWhat a day!", "!Hola! " + prose]
    rules = line_cleaning.LineRules()
    together = line_cleaning.clean_lines(texts_of(*parts), rules)
    for i, part in enumerate(parts):
        alone = line_cleaning.clean_lines(texts_of(part), rules)
        assert [str(column[i]) for column in together] == [str(column[0]) for column in alone]
        assert str(together[-1][i]) == part


def test_ordinary_numbers_stay_and_credentials_go(spark):
    ordinary = ["978-3-16-148410-0", "2023-01-01 2024-12-31", "3.14159265358979", "20240101123000", "1 402 112 000",
                "version-2024-release-candidate", "1998-2024", "12.05.2023 14:30", "0-306-40615-2"]
    secrets = [f"{w}{n}{w[::-1]}{n * 7919 % 10**6}" for n, w in enumerate(["kqzx", "Vbnw", "hJpl", "TrQs", "mmXz"] * 40, 100)]
    rows = [(i, f"They noted {n} in the report.", None) for i, n in enumerate(ordinary * 20)]
    rows += [(1000 + i, f"Set password: {s} before noon.", s) for i, s in enumerate(secrets)]
    df = spark.createDataFrame(rows, "id long, text string, secret string")
    found = personal_data.redact_personal_data(df, personal_data.fit_span_model(df)).select("text", "secret", "personal.*").collect()
    clean = [r for r in found if r.secret is None]
    assert [r.redacted for r in clean] == [r.text for r in clean]
    hidden = [r.secret not in r.redacted for r in found if r.secret]
    assert np.mean(hidden) > 0.95
