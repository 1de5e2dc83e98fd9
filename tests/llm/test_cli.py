"""Test that each CLI command reads a directory of tables and writes its full result."""

import pytest

from milepost.llm import cli
from milepost.llm.sharding import ShardedCorpus
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import generate_text, write_corpus

# The email address is synthetic test data.
TEXTS = [(1, "write to a@example.com"), (2, "one two"), (3, "one two"), (4, None)]


def write_documents(folder, texts):
    return write_corpus(
        folder, documents=[{"doc_id": doc_id, "text": text} for doc_id, text in texts]
    )


@pytest.fixture
def run(spark, tmp_path_factory):
    def run_command(*args):
        output = str(tmp_path_factory.mktemp("command") / "result")
        cli.main([*map(str, args), "--output", output])
        return spark.read.parquet(output)

    return run_command


def test_text_commands_write_expected_output(run, tmp_path):
    data_args = ("--data-dir", write_documents(tmp_path, TEXTS))
    email_counts = run("report", "personal-data", *data_args).select(
        "doc_id", "n_email"
    )
    assert_same_rows(email_counts, [(1, 1), (2, 0), (3, 0), (4, 0)])
    assert_same_rows(
        run("mask", *data_args).select("doc_id", "text"),
        [(1, "write to [EMAIL]"), *TEXTS[1:3], (4, "")],
    )
    fingerprints = dict(collect_tuples(run("fingerprint", *data_args)))
    assert fingerprints[2] == fingerprints[3] and len(set(fingerprints.values())) == 3
    token_counts = dict(
        collect_tuples(run("count-tokens", *data_args).select("doc_id", "n_tokens"))
    )
    assert (token_counts[2], token_counts[4]) == (2, 0)


def test_shard_and_reshard_preserve_all_documents(spark, run, tmp_path):
    texts = [(doc_id, generate_text(20, doc_id)) for doc_id in range(300)]
    folder = tmp_path / "corpus"
    assert (
        run(
            "shard",
            "--data-dir",
            write_documents(tmp_path, texts),
            "--corpus-dir",
            folder,
            "--shards",
            2,
        ).count()
        == 2
    )
    sizes = [
        size
        for _, _, size in collect_tuples(
            run("reshard", "--corpus-dir", folder, "--shards", 3)
        )
    ]
    assert sizes == pytest.approx([sum(sizes) / 3] * 3, rel=0.05)
    assert_same_rows(
        ShardedCorpus(spark, str(folder)).read().select("doc_id", "text"), texts
    )


def test_rejects_zero_shards(capsys):
    with pytest.raises(SystemExit):
        cli.main(["reshard", "--corpus-dir", "anywhere", "--shards", "0"])
    assert "at least one shard" in capsys.readouterr().err
