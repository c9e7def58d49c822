"""Tests for byte-range CSV reads, type inference, and encoding a dataset without a schema."""

import csv
import gzip
import io
import math
import random
from pathlib import Path

import pytest

from fieldfuse.inputs import Inputs
from fieldfuse.plans.csv_dataset import encode_csv
from fieldfuse.sources.text import read_csv, write_csv
from tests.helpers import load, write_files

CSV_FRAGMENTS = ['"', '""', ",", "\n", "\r\n", " ", "a", "é", "😀", "\\", "1,2\n3"]


def parse_csv(text):
    return [
        tuple(field or None for field in row)
        for row in csv.reader(io.StringIO(text, newline=""))
        if row
    ]


def test_infers_narrowest_type_for_each_column(spark, tmp_path):
    cases = {
        ("True", "false", ""): ("boolean", [True, False, None]),
        ("1", "-0", "+9223372036854775807"): ("bigint", [1, 0, 2**63 - 1]),
        ("1", "", "9223372036854775808"): ("double", [1, None, 2.0**63]),
        ("7.0", "NaN", "-Infinity"): ("double", [7, None, -math.inf]),
        ("1e3", ".5", "2."): ("double", [1000, 0.5, 2]),
        ("1", "true", "0"): ("string", ["1", "true", "0"]),
        ("1", "NA", "NaN"): ("string", ["1", "NA", "NaN"]),
        ("1", " 2", "3"): ("string", ["1", " 2", "3"]),
        ("1", "2d", "3"): ("string", ["1", "2d", "3"]),
        ("", "", ""): ("string", [None] * 3),
        ("01", "2", "3"): ("string", ["01", "2", "3"]),
    }
    lines = ["same," * (len(cases) - 1) + "code", *map(",".join, zip(*cases))]
    df = read_csv(
        spark,
        write_files(tmp_path, {"a.csv": "\n".join(lines).encode()}),
        "code string",
    )
    assert [
        (dtype, list(values))
        for (_, dtype), values in zip(df.dtypes, zip(*df.collect()))
    ] == list(cases.values())


@pytest.mark.parametrize("names", [[" a ", "b.`c`", 'd,"\n'], ["a", "A ", "A"]])
@pytest.mark.parametrize("n_rows", [0, 5])
def test_round_trip_preserves_special_column_names(spark, folder, names, n_rows):
    df = (
        spark.range(n_rows, numPartitions=8)
        .selectExpr("id", "' x\\r\\n\"'", "id / 2")
        .toDF(*names)
    )
    write_csv(df, folder)
    loaded_df = read_csv(spark, folder)
    assert loaded_df.columns == names and sorted(
        map(tuple, loaded_df.collect())
    ) == list(map(tuple, df.collect()))


def test_encode_csv_adds_ordinal_codes_and_one_hot_columns_for_observed_values(
    spark, odd_dir, vocabulary, tmp_path
):
    write_csv(Inputs(spark, odd_dir).samples(), f"{tmp_path}/plain")
    write_files(tmp_path, {"dataset_ml/earlier.csv": b"an,earlier,result"})
    encoded_df, summary_df = encode_csv(
        spark, f"{tmp_path}/plain", vocabulary, str(tmp_path)
    )

    rows = sorted(load(odd_dir, "leaf_samples"), key=lambda row: row["sample_id"])
    table = {
        name: [row[name] if row[name] == row[name] != "" else None for row in rows]
        for name in rows[0]
    }
    kinds = {"soil_type": "soil", "season": "season", "region": "region"}
    for name, kind in kinds.items():
        codes = {term: code for code, term in enumerate(vocabulary.terms[kind])}
        table[f"{name}_encoded"] = list(map(codes.get, table[name]))
    for name in ("season", "region", "soil_type"):
        for term in sorted(set(table[name]) - {None}):
            table[f"{kinds[name]}_{term}"] = [value == term for value in table[name]]
    assert encoded_df.columns == list(table) and sorted(
        map(tuple, encoded_df.collect())
    ) == list(zip(*table.values()))
    assert {
        parse_csv(path.read_bytes().decode())[0]
        for path in Path(tmp_path, "dataset_ml").glob("part*")
    } == {(*table,)}

    def summarize_column(values):
        non_null = [value for value in values if value is not None]
        dtype, checksum_terms = {
            bool: (
                "boolean",
                [key for key, value in zip(table["sample_id"], values) if value],
            ),
            int: ("bigint", non_null),
            float: ("double", non_null),
            str: ("string", [len(str(value)) for value in non_null]),
        }[type(non_null[0])]
        return (
            dtype,
            len(values) - len(non_null),
            len(set(non_null)),
            pytest.approx(sum(filter(math.isfinite, checksum_terms))),
        )

    expected = [
        (position, name, *summarize_column(values))
        for position, (name, values) in enumerate(table.items())
    ]
    assert sorted(map(tuple, summary_df.collect())) == expected
    with pytest.raises(ValueError, match="its own input"):
        encode_csv(spark, f"{tmp_path}/dataset_ml", vocabulary, str(tmp_path))
