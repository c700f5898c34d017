"""Each stage of the corpus pipeline on odd rows, and the whole pipeline on a small corpus. All texts are made up."""

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id bigint, text string, row string, secrets string, kept int, hits string, n_chars bigint, group_id string"
KEEPS_ODD_TEXTS = {"near copies", "benchmark leaks", "secrets"}


def prose(seed, n=120):
    r = np.random.default_rng(seed)
    words = ["".join(r.choice(list("abcdefghijklmnop"), r.integers(2, 9))) for _ in range(n)]
    return " ".join(w + "." * (i % 12 == 11) for i, w in enumerate(words))


def row(i, text):
    return i, text, "r", "mine", 5, None, len(text) if text is not None else None, "g"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    copy = prose(2).split()
    texts = [prose(i) for i in range(40)] + [" ".join(copy[:60] + ["new"] + copy[61:]), prose(2), prose(50) + " " + prose(99, 30), prose(51) + " password: hunter2hunter2",
                                             None, "", " ", "* " * 80]
    spark.createDataFrame([row(i, t) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("item", prose(99, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stage_keeps_columns_and_sound_rows(spark, data_dir, name, stage):
    docs = spark.createDataFrame([row(i, prose(i)) for i in range(30)] + [row(None, prose(70)), row(90, None), row(91, ""), row(92, "x" * 300_000)], SCHEMA)
    out = stage(spark, docs, data_dir)
    assert out.schema.names == docs.schema.names and [f.dataType for f in out.schema] == [f.dataType for f in docs.schema]
    rows = {r.doc_id: tuple(r) for r in out.collect()}
    assert all(rows[i] == row(i, prose(i)) for i in range(30)) and rows[None] == row(None, prose(70))
    assert ({90, 91} <= rows.keys()) == (name in KEEPS_ODD_TEXTS)
    assert stage(spark, docs.limit(0), data_dir).count() == 0


def test_stages_take_effect(spark, data_dir):
    docs, left = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, data_dir), "stage")
        left[name] = {r.doc_id: r.text for r in docs.select("doc_id", "text").collect()}
    assert set(range(40)) - {2} <= left["quality rules"].keys() and not {44, 45, 46, 47} & left["quality rules"].keys()
    assert len({2, 40, 41} & left["near copies"].keys()) == 1
    assert 42 in left["near copies"] and 42 not in left["benchmark leaks"]
    assert "hunter2" in left["benchmark leaks"][43] and "hunter2" not in left["secrets"][43]
    packed = pipeline.run(spark, data_dir).collect()
    assert {p.doc_id for s in packed for p in s.pieces} == left["secrets"].keys()
