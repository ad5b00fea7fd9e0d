"""Tests for reading CSV directories. The malformed files are synthetic."""

import csv
import gzip
import io
import random

import pytest

from forecourt.sources import csv_files
from forecourt.sources.csv_files import CsvFolder
from tests.support import assert_same_rows, settings


@pytest.fixture(params=["whole files", "blocks"])
def read(request, spark, tmp_path):
    """Write files and read them back, either whole or split into blocks of a few hundred bytes."""
    use_blocks = request.param == "blocks"

    def write_and_read(files):
        for name, content in files.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(
                content if isinstance(content, bytes) else content.encode()
            )
        return CsvFolder(
            spark, str(tmp_path), "*.csv", ["a", "b"], 0 if use_blocks else 10**6
        ).records()

    block_read_conf = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.sources.binaryFile.maxLength": 0,
    }
    with settings(spark, block_read_conf if use_blocks else {}):
        yield write_and_read


def test_csv_writer_output_round_trips(read):
    rng = random.Random(0)

    def random_field():
        return "".join(rng.choices('x é,"\n\r\\', k=rng.randrange(6)))

    files, expected = {}, []
    for name, header, line_end in [
        ("x y+%2B.csv", "ab", "\n"),
        ("[2] 10:00.csv", "cba", "\r\n"),
    ]:
        rows = [{key: random_field() for key in header} for _ in range(300)]
        buffer = io.StringIO(newline="")
        writer = csv.DictWriter(buffer, list(header), lineterminator=line_end)
        writer.writeheader()
        writer.writerows(rows)
        files[name] = "\N{BYTE ORDER MARK}" + buffer.getvalue()
        expected += [(name, None, row["a"] or None, row["b"] or None) for row in rows]
    records_df = read(
        files | dict.fromkeys(["other.CSV", "done/1.csv", "day=1/1.csv"], "a,b\n1,2\n")
    )
    assert_same_rows(
        records_df.filter("is_record").select("source_file", "fault", "a", "b"),
        expected,
    )


def test_short_records_blank_lines_and_stray_quotes_are_tolerated(read):
    records_df = read(
        {"f.csv": '\n  \n"a",b,a\n1\n\n   \r\n""\n5" pipe,NA,x\n 2 ,'}
    ).filter("is_record")
    expected = [
        (None, "1", None),
        (None, None, None),
        (None, '5" pipe', "NA"),
        (None, " 2 ", None),
    ]
    assert_same_rows(records_df.select("fault", "a", "b"), expected)


def test_stray_quote_does_not_affect_later_multiline_field(read):
    records_df = read({"f.csv": 'a,b\n5" pipe,1\n"two\nlines",2\n3,4\n'}).filter(
        "is_record"
    )
    expected = [(None, '5" pipe', "1"), (None, "two\nlines", "2"), (None, "3", "4")]
    assert_same_rows(records_df.select("fault", "a", "b"), expected)


@pytest.mark.parametrize("longest_record", [25, 10**6])
def test_block_and_gzip_reads_match_whole_file_reads(
    spark, tmp_path, monkeypatch, longest_record
):
    monkeypatch.setattr(csv_files, "LONGEST_MULTILINE_RECORD", longest_record)
    rng = random.Random(longest_record)
    fragments = ["x", "é ", ",", ",", '"', '""', ',"', '",', "\n", "\n", "\r\n", "\r"]
    fragments += ['\n"a\nb",c\n', '\n"' + "y\n" * 12 + '"\n']
    for index in range(40):
        content = (
            rng.choice(["a,b\n"] * 4 + ["", "a,b,"])
            + "".join(rng.choices(fragments, k=4 * index))
        ).encode()
        (tmp_path / f"{index}.csv").write_bytes(content)
        (tmp_path / f"{index}.gz").write_bytes(gzip.compress(content))

    def read_records(pattern, whole_file_bytes):
        df = CsvFolder(
            spark, str(tmp_path), pattern, ["a", "b"], whole_file_bytes
        ).records()
        rows = df.selectExpr(
            "split(source_file, '[.]')[0]", "fault", "missing", "is_record", "a", "b"
        ).collect()
        files = {row[:1] for row in rows}
        errors = {row[:3] for row in rows if row.fault}
        return [*files, *errors, *(row for row in rows if row.is_record)]

    expected = read_records("*.csv", 10**6)
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 150,
            "spark.sql.files.maxPartitionNum": 16,
        },
    ):
        assert_same_rows(read_records("*.csv", 0), expected)
        assert_same_rows(read_records("*.gz", 10**6), expected)


def test_errors_are_reported_per_file(read):
    files = {
        "sound.csv": ("a,b\n1,2\n", None),
        "header_only.csv": ("a,b", None),
        "zero_bytes.csv": ("", "empty_file"),
        "blank.csv": (" \n\r\n", "empty_file"),
        "recased.csv": ("A,b\n1,2\n", "missing_columns"),
        "empty_surplus.csv": ("a,b\n1,2\n1,2,\n", "surplus_fields"),
        "unclosed.csv": ('a,b\n1,"2\n3,4\n', "broken_quoting"),
        "swallowed.csv": ('a,b\n1,"2\n3,"4"\n', "broken_quoting"),
        "latin1.csv": ("a,b\n1,é\n".encode("latin-1"), "bad_encoding"),
    }
    records_df = read({name: content for name, (content, _) in files.items()})
    errors_df = records_df.groupBy("source_file").agg({"fault": "max"})
    assert_same_rows(errors_df, [(name, error) for name, (_, error) in files.items()])


def test_very_long_field_does_not_overflow_stack(spark, tmp_path):
    (tmp_path / "long.csv").write_text('a,b\n"' + 'x"",\n' * 100_000 + '",1\n')
    records_df = CsvFolder(spark, str(tmp_path), "*.csv", ["a", "b"]).records()
    assert_same_rows(
        records_df.selectExpr("fault", "length(a)", "b"), [(None, 400_000, "1")]
    )


def test_empty_directory_returns_no_rows_and_missing_directory_raises(spark, tmp_path):
    assert CsvFolder(spark, str(tmp_path), "*.csv", ["a"]).records().isEmpty()
    with pytest.raises(FileNotFoundError):
        CsvFolder(spark, str(tmp_path / "absent"), "*.csv", ["a"]).records()
