"""End-to-end tests of every pipeline stage, using injected test cases mixed with edge-case rows."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import assert_same_table, records, collect_tuples
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    generate_text,
    split_on_whitespace,
    write_corpus,
)

COLUMNS = ["doc_id", "text", "source", "lang", "n_chars"]


def test_stages_drop_expected_rows_and_interrupted_run_resumes(
    spark, tmp_path, monkeypatch
):
    item = generate_text(30, "item")
    clean = [
        (doc_id, generate_text(100, doc_id), f"source {doc_id % 4}")
        for doc_id in range(200)
    ]
    # The toxic terms are nonsense words invented for this test.
    toxic = [
        (doc_id, f"{generate_text(100, doc_id)} grax vorn", "a")
        for doc_id in range(200, 240)
    ]
    duplicates = [(300, clean[0][1], "a"), (301, clean[1][1] + " more", "a")]
    contaminated = [(400, f"{generate_text(100, 400)} {item}", "a")]
    rows = [
        (*row, None, len(row[1] or ""))
        for row in clean + toxic + duplicates + contaminated + EDGE_CASE_ROWS
    ]
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(230)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, item)]
    )
    output = tmp_path / "output"

    def fail(*_):
        raise InterruptedError

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], fail)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, str(output))
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, fail) for name, _ in stages[:2]] + stages[2:]
    )
    shards = corpus_pipeline.run(spark, data_dir, str(output))

    results = {name: spark.read.parquet(str(output / name)) for name, _ in stages[:-1]}
    assert all(result.columns == COLUMNS for result in results.values())
    ids = [
        Counter(row[0] for row in rows),
        *(
            Counter(row[0] for row in collect_tuples(result))
            for result in results.values()
        ),
    ]
    assert ids[0] - ids[1] == Counter(range(200, 240))
    assert ids[1] - ids[2] == Counter([300, 301, 901, 902, 903, None])
    assert ids[2] - ids[3] == Counter([400])
    words_before, words_after = (
        sum(len(split_on_whitespace(row["text"])) for row in records(results[name]))
        for name in ("decontamination", "mixing")
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=5)
        and max(ids[4][doc_id] for doc_id in range(200)) == 2
    )
    assert_same_table(shards.select(COLUMNS), results["mixing"])
    assert {shard for shard, in collect_tuples(shards.select("shard"))} <= set(
        range(corpus_pipeline.NUM_SHARDS)
    )


def test_empty_input_produces_empty_shards(spark, tmp_path):
    shards = corpus_pipeline.run(spark, write_corpus(tmp_path))
    assert shards.isEmpty() and shards.columns == [*COLUMNS, "size", "shard", "slot"]
