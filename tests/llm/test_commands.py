"""Tests for the CLI commands. The texts, credential and corrupt archive are synthetic."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import make_document_table, generate_text
from turnout.llm.cli import main
from turnout.llm.warc import read_warc

TEXTS = [
    generate_text(120, 1),
    generate_text(120, 1),
    "token=madeup0000 " + generate_text(120, 2),
]


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., dict[str, list]]:
    """Run a command on the test documents or another command's output and return its columns."""
    pages = pa.array(f"<nav>Home</nav><p>{text}</p>" for text in TEXTS)
    input_table = make_document_table(enumerate(TEXTS)).append_column("html", pages)
    pq.write_table(input_table, tmp_path / "given")

    def run_command(name: str, *options: str, after: str = "given") -> dict[str, list]:
        assert main([name, str(tmp_path / after), str(tmp_path / name), *options]) == 0
        return pq.read_table(tmp_path / name).sort_by("doc_id").to_pydict()

    return run_command


def test_document_annotation_commands(run):
    assert run("extract")["text"] == [" ".join(text.split()) for text in TEXTS]
    assert run("languages")["lang_pred"] == ["lo"] * 3
    assert run("quality")["kept"] == [True] * 3
    original, duplicate, distinct = run("fingerprint")["fingerprint"]
    assert original == duplicate != distinct


def test_dedup_and_mix_commands(run):
    assert run("dedup")["doc_id"] == [0, 2]
    mixed = run("mix", "--epochs", "100", "--weights", "web=1")
    assert len(mixed["doc_id"]) == pytest.approx(300, rel=0.2)


def test_stateful_commands(run, tmp_path):
    shards = run("shard", "--shards", "3", "--maps", str(tmp_path / "maps"))
    assert sorted(shards["shard"]) == [0, 1, 2]
    findings = run("secrets", "--ledger", str(tmp_path / "ledger"))
    assert findings == {"doc_id": [2], "kind": ["assign"], "start": [6], "end": [16]}


def test_encode_decode_round_trip(run):
    assert "text" not in run("encode")
    assert run("decode", after="encode")["decoded"] == [text.encode() for text in TEXTS]


def test_corrupt_archive_fails_conversion_only_in_strict_mode(spark, tmp_path, capsys):
    (tmp_path / "arc").write_bytes(
        b"no header\nftp://a.example/ 192.0.2.1 19990101 a/b 2\nhi\n"
    )
    args = ["convert", str(tmp_path / "arc"), str(tmp_path / "warc")]
    assert main([*args, "--strict"]) == 1
    assert main(args) == 0 and "bad header" in capsys.readouterr().out
    assert [row.payload for row in read_warc(spark, args[2]).collect()] == [b"hi"]
