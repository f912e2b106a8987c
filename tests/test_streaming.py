"""Stream jobs on a few small arriving files; all posts are made up for the tests."""

from __future__ import annotations

import os

import pytest

from tonality.ml import text_model as tm
from tonality.ml.model_store import ModelStore
from tonality.operators.resources import Resources

FILES = {
    1: [("good day", "Positive"), ("bad day", "Positive")],
    2: [("", "stray"), ("unheard words", None)],
    3: [("GOOD good", "Positive"), ("bad", "Negative")],
}
RESOURCES = Resources(stop_words=frozenset({"the"}))


@pytest.fixture(scope="module")
def model(spark):
    rows = [("Positive", ["good", "day"]), ("Negative", ["bad", "day"])] * 6
    return tm.fit_text_model(spark.createDataFrame(rows, "Category string, words array<string>"))


@pytest.fixture
def arrivals(tmp_path):
    folder = tmp_path / "arrivals"
    folder.mkdir()
    for seq, lines in FILES.items():
        rows = [f'"{text}"\t"x"\t"0.0"\t{label or chr(92) + "N"}' for text, label in lines]
        file = folder / f"{seq}.tsv"
        file.write_text("\n".join(["rawData\ttokens\tsentiment\tCategory", *rows]) + "\n")
        os.utime(file, (1_700_000_000 + seq,) * 2)
    return str(folder)


def lines_of(found):
    return sorted((r.file_seq, r.line_no) for r in found)


EVERY_LINE = [(seq, line) for seq in FILES for line in (1, 2)]


def test_a_model_save_cut_short_changes_nothing(spark, model, tmp_path, monkeypatch):
    store = ModelStore(spark, f"{tmp_path}/models")
    store.use(store.save(model, RESOURCES))

    def fail(*args):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(tm, "save_resources", fail)
        with pytest.raises(OSError):
            store.save(model, RESOURCES)
    assert store.version_in_use() == 1 and store.load(1)[1] == RESOURCES
    with pytest.raises(ValueError):
        store.use(2)
    assert store.save(model, RESOURCES) == 2 and store.version_in_use() == 1


def write_file(folder, name, seq, text):
    file = folder / name
    file.write_text("rawData\ttokens\tsentiment\tCategory\n" + f'"{text}"\t"post"\t"0.5"\tPositive\n')
    os.utime(file, (1_700_000_000 + seq,) * 2)
