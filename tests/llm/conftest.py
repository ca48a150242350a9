"""Small document tables with the odd rows that real corpora have."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from invented_texts import prose

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, Spans string, accepted string, quality_score string, entries int"


@pytest.fixture(scope="session")
def odd_texts():
    shared = prose(1, 40)
    texts = [prose(i, 80 + i) for i in range(10, 30)]
    texts += [texts[0], texts[0], texts[1] + " tail", f"{prose(40, 30)} {shared} {prose(41, 30)}", f"{shared}\n{shared}",
              None, "", " \t\n", "x", "é ß 😀 日本語", "a" * 3000, prose(50, 30_000), "| |\n| |\n$$$ ###", " a@b.co "]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """Documents with extra columns whose names the operators would like to use, NULL ids and a repeated row."""
    rows = [(i, t, None if i % 7 == 0 else "en", f"s{i % 2}", len(t or ""), "x", "y", None, 1) for i, t in enumerate(odd_texts)]
    rows += [(None, odd_texts[2], None, None, None, None, None, None, None), (None, None, None, None, None, None, None, None, None), rows[3]]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
