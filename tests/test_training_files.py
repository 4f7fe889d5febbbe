"""Check the training file queries against Python's built-in decoders and CSV reader."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.plans import files as queries
from tests import brute_force
from tests.compare import assert_same_rows
from tests.samples import (
    EDGE_CASE_FILES,
    BYTE_ORDER_MARK,
    HEADER,
    LOW_RISK_LINE,
    HIGH_RISK_LINE,
    IDEOGRAPHIC_SPACE,
    make_upload,
)

REQUIRED_COLUMNS = [*HEADER.split(","), "diabetes"]
LABELS = {"1": 1, "Positive": 1, "0": 0, "Negative": 0}
VALID_CSV = f"{HEADER},diabetes\n{LOW_RISK_LINE},0\n{HIGH_RISK_LINE},1\n"


def _generate_fuzzed_files(count: int) -> list[str]:
    """Append random tokens to valid CSV content to cover quoting edge cases that handwritten tests would miss."""
    tokens = [
        '"',
        '""',
        ",",
        ",",
        ",",
        "\n",
        "\r\n",
        "1",
        "0",
        "NA",
        " ",
        "x",
        '"1"',
        '",\n"',
        IDEOGRAPHIC_SPACE,
    ]
    rng = random.Random(6)
    return [
        VALID_CSV + "".join(rng.choices(tokens, k=rng.randrange(12)))
        for _ in range(count)
    ]


@pytest.fixture(scope="module")
def files(small_dir, tmp_path_factory):
    """Return a data directory of sample and synthetic training files, and their Python-parsed contents by file ID."""
    contents = [
        *EDGE_CASE_FILES,
        *_generate_fuzzed_files(400),
        (BYTE_ORDER_MARK + VALID_CSV + "女,1x,,,\N{NO SMOKING SYMBOL},,,,1").encode(
            "gb18030"
        ),
        VALID_CSV.encode() + b"\x81",
        VALID_CSV + f"{HIGH_RISK_LINE},Positive",
        VALID_CSV + f"{HIGH_RISK_LINE},",
        VALID_CSV + f" {LOW_RISK_LINE} ,0\nMale,NA,,,,,,,1\nMale,,None,,,,,,1",
        VALID_CSV.replace(",1\n", ",yes\n"),
        VALID_CSV.replace(",1\n", ",Negative\n"),
        VALID_CSV.replace("diabetes", "diabetes,diabetes,"),
    ]
    sample_files = pq.read_table(f"{small_dir}/training_files.parquet")
    synthetic_files = pa.Table.from_pylist(
        [make_upload(i, content) for i, content in enumerate(contents)],
        sample_files.schema,
    )
    data_dir = tmp_path_factory.mktemp("files")
    table = pa.concat_tables([sample_files, synthetic_files])
    pq.write_table(table, data_dir / "training_files.parquet")
    return str(data_dir), {
        row["file_id"]: brute_force.read_csv(row["file_bytes"])
        for row in table.to_pylist()
    }


def _expected_status(header, rows) -> str:
    if header is None:
        return "unreadable"
    if set(REQUIRED_COLUMNS) - set(header):
        return "missing_columns"
    targets = {row[header.index("diabetes")] for row in rows}
    failures = {
        "empty": not rows,
        "not_binary": len(targets - {None}) != 2,
        "unexpected_label": targets - set(LABELS),
    }
    return next((status for status, failed in failures.items() if failed), "accepted")


def test_validation_matches_reference_parser(spark, files):
    data_dir, parsed = files
    expected = []
    for file_id, (encoding, header, rows) in parsed.items():
        missing_columns = [
            name for name in REQUIRED_COLUMNS if name not in (header or ())
        ]
        stats = (
            missing_columns,
            len(rows),
            sum(None in row for row in rows),
            len(rows) - len(set(map(tuple, rows))),
        )
        expected.append(
            (
                file_id,
                encoding,
                _expected_status(header, rows),
                *(stats if header else [None] * 4),
            )
        )
    assert len({row[2] for row in expected}) == 6
    assert_same_rows(queries.training_file_validation(spark, data_dir), expected)


def test_load_overwrites_previous_output_and_records_rejected_files(
    spark, small_dir, files, tmp_path
):
    data_dir, parsed = files
    expected_rows, expected_rejections = [], []
    for file_id, (_, header, rows) in parsed.items():
        if _expected_status(header, rows) != "accepted":
            expected_rejections.append((file_id, _expected_status(header, rows)))
            continue
        for row_no, row in enumerate(rows, start=1):
            *cells, target = (row[header.index(name)] for name in REQUIRED_COLUMNS)
            values = (
                cell if i in (0, 4) else brute_force.number(cell)
                for i, cell in enumerate(cells)
            )
            expected_rows.append((file_id, row_no, *values, LABELS[target]))
    queries.load_training_files(spark, small_dir, str(tmp_path))
    assert_same_rows(
        queries.load_training_files(spark, data_dir, str(tmp_path)), expected_rows
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/refused_files").select("file_id", "status"),
        expected_rejections,
    )


def test_infers_column_kinds(spark, files):
    data_dir, parsed = files
    expected = []
    for file_id, (_, header, rows) in parsed.items():
        for column_index, cells in enumerate(zip(*rows, strict=True)):
            values = set(cells) - {None}
            if header[column_index] == "diabetes" and column_index == header.index(
                "diabetes"
            ):
                kind, feature_count = "target", 0
            elif all(brute_force.number(value) is not None for value in values):
                kind = "numeric"
                feature_count = min(len(values), 1)
            else:
                kind = "categorical"
                feature_count = 1 if len(values) == 2 else len(values)
            expected.append(
                (
                    file_id,
                    column_index + 1,
                    header[column_index],
                    kind,
                    cells.count(None),
                    feature_count,
                )
            )
    assert_same_rows(queries.file_column_kinds(spark, data_dir), expected)
