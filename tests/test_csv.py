"""Tests for parallel CSV reads and export replacement. The malformed lines are synthetic."""

import csv
import io
import random

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from salesmart.frames import create_small_df
from salesmart.schema import SALES, SELLERS
from salesmart.session import overridden
from salesmart.sources import csv_records
from salesmart.sources.csv_files import (
    CsvExport,
    MissingColumnsError,
    read_typed_csv,
    write_csv,
)
from salesmart.sources.csv_records import SPLIT, CsvInput
from salesmart.sources.delivery import add_row_numbers
from salesmart.sources.files import HadoopPath, list_data_files
from salesmart.sources.scratch import materialize, allocate_scratch_folder
from tests.comparing import (
    assert_same_rows,
    get_bytes_read,
    collect_rows,
    count_shuffled_rows,
)
from tests.odd_tables import EDGE_CASE_STRINGS

EDGE_CASE_RECORDS = [
    "1,plain",
    '2,12" pipe',
    '3,"a ""b"", c"',
    '4,"two\nlines"',
    '"5\r\n","\n\nid,note\n"',
    '6,"a\n"",""\nb"',
    '7,"bare\rreturn"',
    '8,"' + "long\n" * 450 + '"',
    '9,"ends in a comma,\n"',
    "   ",
    "",
    ",",
]


@pytest.mark.parametrize("split_size", ["1k", "128m"])
@pytest.mark.parametrize(
    "kinds", [EDGE_CASE_RECORDS, [r for r in EDGE_CASE_RECORDS if "\n" not in r]]
)
def test_records_and_row_numbers_are_independent_of_split_size(
    spark, tmp_path, kinds, split_size
):
    rng = random.Random(0)
    body = (
        "".join(rng.choice(kinds) + rng.choice(["\n", "\r\n"]) for _ in range(300))
        + "last,"
    )
    (tmp_path / "a.csv").write_bytes(f"id,note\r\n{body}".encode())
    expected = list(
        enumerate(filter(None, csv.reader(io.StringIO(body, newline=""))), start=1)
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        records = materialize(CsvInput(spark, str(tmp_path / "a.csv")).records())
    assert (
        sorted(
            collect_rows(add_row_numbers(records, records).select("row_no", "fields"))
        )
        == expected
    )
    assert (records.select(SPLIT).distinct().count() > 2) == (split_size == "1k")


def write_multiline_csv(path, n_records: int) -> list[list[str]]:
    """Write and return random text records, one in every thousand of which spans three lines."""
    rng = random.Random(0)
    notes = (
        "a\nb\nc" if key % 1000 == 7 else rng.randbytes(500).hex()
        for key in range(n_records)
    )
    records = [[str(key), note] for key, note in enumerate(notes)]
    with open(path, "w", newline="") as output:
        csv.writer(output).writerows([["id", "note"], *records])
    return records


def test_split_files_are_read_without_copying_to_scratch(spark, tmp_path):
    expected = write_multiline_csv(tmp_path / "a.csv", 2000)
    with allocate_scratch_folder(spark, "lines") as scratch:
        with overridden(spark, {"spark.sql.files.maxPartitionBytes": "300k"}):
            records = CsvInput(spark, str(tmp_path)).records(scratch)
        assert sorted(row.fields for row in records.collect()) == sorted(expected)
        assert (
            sum(
                file.length
                for file in list_data_files(spark, f"{scratch.path}/*").collect()
            )
            < 1e5
        )


def test_single_line_records_in_large_unsplit_file_are_not_shuffled(
    spark, tmp_path, any_size
):
    expected = write_multiline_csv(tmp_path / "a.csv", 9000)
    with overridden(spark, {"spark.sql.files.minPartitionNum": "1"}):
        ids = CsvInput(spark, str(tmp_path)).records().selectExpr("fields[0]")
        assert 0 < count_shuffled_rows(ids) < 100
    assert sorted(key for (key,) in ids.collect()) == sorted(key for key, _ in expected)


def test_header_validation_and_multiline_detection_share_one_scan(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_MOST_SORTED_BYTES", 0)
    expected = write_multiline_csv(tmp_path / "a.csv", 2000)
    initial_bytes_read = get_bytes_read(spark)
    records = CsvInput(spark, str(tmp_path)).records().collect()
    assert (
        round(
            (get_bytes_read(spark) - initial_bytes_read)
            / (tmp_path / "a.csv").stat().st_size
        )
        == 3
    )
    assert sorted(row.fields for row in records) == sorted(expected)


@pytest.mark.parametrize("split_size", ["2k", "128m"])
def test_edge_case_lines_parse_identically_in_small_and_large_inputs(
    spark, tmp_path, monkeypatch, split_size
):
    rng = random.Random(0)
    lines = [
        "1,plain",
        "1,plain",
        ",",
        "",
        " ",
        '2,"x"y',
        '"',
        '""',
        '3,"open',
        'shut",4',
        '","',
    ]
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            "\n".join(["", "id,note", *rng.choices(lines, k=1500)])
        )
    (tmp_path / "header_only.csv").write_text("id,note\n")
    (tmp_path / "empty.csv").touch()

    def read_sorted_records() -> list[str]:
        records = CsvInput(spark, str(tmp_path)).records().select("record", "fields")
        return sorted(map(repr, collect_rows(records)))

    expected = read_sorted_records()
    monkeypatch.setattr(csv_records, "_MOST_SORTED_BYTES", 0)
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
        assert read_sorted_records() == expected


@pytest.mark.parametrize("opening", ["note,id", '"id",note', '1,"x"\nid,note'])
def test_validates_headers_of_large_inputs(spark, tmp_path, monkeypatch, opening):
    monkeypatch.setattr(csv_records, "_MOST_SORTED_BYTES", 0)
    write_multiline_csv(tmp_path / "a.csv", 10)
    (tmp_path / "b.csv").write_text(f"{opening}\n2,y\n")
    with pytest.raises(ValueError, match="header does not conform.*b.csv"):
        CsvInput(spark, str(tmp_path)).records()


def test_multiline_records_among_quoted_records_are_reassembled_across_splits(
    spark, tmp_path
):
    rng = random.Random(0)
    notes = [
        "plain",
        'a "b", c',
        "x,y",
        "long\n" * 200 + "end",
        'a ""\n' * 900,
        "two\nlines",
    ]
    sampled_notes = rng.choices(notes, [100, 100, 100, 2, 1, 2], k=4000)
    expected = [[str(key), note] for key, note in enumerate(sampled_notes)]
    with open(tmp_path / "a.csv", "w", newline="") as output:
        csv.writer(output).writerows([["id", "note"], *expected])
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "8k"}):
        records = CsvInput(spark, str(tmp_path)).records().collect()
    assert sorted(row.fields for row in records) == sorted(expected)


def test_unclosed_quote_corrupts_only_remainder_of_same_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('id,"long\nnote"\n1,"x"y\n2,"open\n3,z\n')
    (tmp_path / "b.csv").write_text('id,"long\nnote"\n4,fine\n')
    source = CsvInput(spark, str(tmp_path))
    assert source.header == ["id", "long\nnote"]
    assert sorted(collect_rows(source.records().select("record", "fields"))) == [
        ('1,"x"y', ["1", '"x"y']),
        ('2,"open\n3,z', None),
        ("4,fine", ["4", "fine"]),
    ]


def test_text_round_trips_with_both_readers_except_empty_becomes_null(spark, tmp_path):
    texts = [*EDGE_CASE_STRINGS, *'"\n\r\0\ufeff ', '""', "\\N", "x" * 20_000, "", None]
    export = CsvExport(HadoopPath(spark, str(tmp_path / "a.csv")))
    fields = SELLERS.fields[:3]
    rows = [(text, seller_id, text) for seller_id, text in enumerate(texts)]
    export.replace(
        create_small_df(spark, rows, "seller_name string, seller_id long, email string")
    )
    expected = [
        (name or None, seller_id, email or None) for name, seller_id, email in rows
    ]
    assert_same_rows(collect_rows(export.read()), expected)
    typed_df = read_typed_csv(spark, export.location.path, fields)
    assert_same_rows(collect_rows(typed_df.select(export.read().columns)), expected)


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("seller_name,email\nx,y\n")
    (tmp_path / "b.csv").write_text("email,seller_name\ny,x\n")
    with pytest.raises(ValueError, match="header does not conform"):
        read_typed_csv(spark, str(tmp_path), SELLERS.fields[1:3]).collect()


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("seller_name\nx\n")
    with pytest.raises(MissingColumnsError, match="email"):
        read_typed_csv(spark, str(tmp_path), SELLERS.fields[1:3])


@pytest.mark.parametrize(
    ("line", "complaint"), [("1.5,2", "Unreadable sale_id"), ("1", "Broken")]
)
def test_accepts_integers_ending_in_point_zero_and_rejects_malformed_rows(
    spark, tmp_path, line, complaint
):
    path = tmp_path / "a.csv"
    path.write_text("VentaID,TiempoID\n9007199254740993.0,20200101\n")
    assert collect_rows(read_typed_csv(spark, str(path), SALES.fields[:2])) == [
        (2**53 + 1, 20200101)
    ]
    path.write_text(f"VentaID,TiempoID\n{line}\n")
    with pytest.raises(PySparkException, match=complaint):
        read_typed_csv(spark, str(path), SALES.fields[:2]).collect()


@pytest.mark.parametrize("most_sorted_bytes", [0, 8 << 20])
def test_gzip_part_files_are_smaller_and_round_trip(
    spark, tmp_path, monkeypatch, most_sorted_bytes
):
    monkeypatch.setattr(csv_records, "_MOST_SORTED_BYTES", most_sorted_bytes)
    rows = [(key, f' Ñu "{key % 7}",\nNA ') for key in range(3000)]
    sellers = create_small_df(
        spark, rows, "seller_id bigint, seller_name string"
    ).repartition(3)
    write_csv(sellers, str(tmp_path / "plain"))
    write_csv(sellers, str(tmp_path / "packed"), compression="gzip")
    uncompressed_size, compressed_size = (
        sum(part.stat().st_size for part in tmp_path.glob(f"{name}/part-*"))
        for name in ("plain", "packed")
    )
    assert compressed_size < uncompressed_size / 3
    actual = read_typed_csv(spark, str(tmp_path / "packed"), SELLERS.fields[:2])
    assert_same_rows(collect_rows(actual), rows)


def test_export_preserves_previous_output_on_failure_and_does_not_overwrite_unmanaged_files(
    spark, tmp_path
):
    export = CsvExport(HadoopPath(spark, str(tmp_path / "a.csv")))
    export.replace(spark.range(3))
    with pytest.raises(PySparkException, match="lost"):
        export.replace(
            spark.range(9).select(F.expr("if(id = 8, raise_error('lost'), id) AS id"))
        )
    assert (export.read().count(), export.obsolete_paths()) == (3, [])
    (tmp_path / "b.csv").write_text("someone else's")
    with pytest.raises(FileExistsError):
        CsvExport(HadoopPath(spark, str(tmp_path / "b.csv"))).replace(spark.range(3))
