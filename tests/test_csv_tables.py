import csv
import gzip
import random
from collections import Counter
from functools import partial

import pytest

from signalyard.columns import text_schema
from signalyard.sources.csv_tables import (
    CsvDialect,
    read_csv,
    read_delivered_csv,
    write_csv,
)
from signalyard.sources.scans import read_or_empty
from tests.deployment import collect_multiset, frame

# Synthetic fragments that a CSV reader or writer might misinterpret as syntax.
TEXT_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "\t",
    "#",
    "\\N",
    "null",
    "é温😀",
    "'",
]


def random_edge_case_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 5))) for _ in range(count)
    ]


@pytest.mark.parametrize("escape", ['"', "\\"])
def test_round_trip_preserves_arbitrary_text(spark, tmp_path, escape):
    texts = [*random_edge_case_texts(1, 1500), None, None, "x" * 20_000]
    rows = [
        *zip(texts, texts[::-1], texts[7:] + texts[:7], strict=True),
        (None,) * 3,
        ("",) * 3,
        ("a", "b", "c"),
    ]
    path = str(tmp_path / "table")
    dialect = CsvDialect(escape)
    write_csv(frame(spark, rows, "a string, b string, c string"), path, dialect)
    assert collect_multiset(read_csv(spark, path, dialect)) == Counter(rows)


@pytest.mark.parametrize("line_ends", [["\n"], ["\r\n"], ["\n", "\r\n"]])
def test_reads_delivered_files_written_by_python_csv_module(spark, tmp_path, line_ends):
    rng = random.Random(2)
    texts = random_edge_case_texts(3, 900)
    records = [["id", *rng.sample(texts, rng.randint(0, 3))] for _ in range(400)]
    with (tmp_path / "a b+%.csv").open("w", newline="") as file:
        for record in [["a", "b", "c"], *records]:
            csv.writer(
                file,
                quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
                lineterminator="\r\n",
            ).writerow(record)
            file.seek(file.tell() - 2)
            file.write(rng.choice(line_ends) * rng.choice([1, 1, 2]))
            file.truncate()
        file.write("last,line")
    (tmp_path / "only-header.csv").write_bytes(b"a,b,c\r\n")
    df = read_delivered_csv(
        spark, str(tmp_path), CsvDialect(empty_is_null=True), file_col="file"
    )
    padded_records = [[*record, "", ""][:3] for record in [*records, ["last", "line"]]]
    assert df.columns == ["a", "b", "c", "file"]
    assert collect_multiset(df) == Counter(
        (*(field or None for field in record), "a b+%.csv") for record in padded_records
    )


def test_preserves_quoted_carriage_return_at_end_of_record(spark, tmp_path):
    long_value = "x" * 3_000_000
    content = f'a,b\r\n1,"line\r"\r\n2,"\r"\n3,line\r\n"\r"\r\n\r\n5,{long_value}\r\n6,"end\r"'
    (tmp_path / "a.csv").write_bytes(content.encode())
    assert collect_multiset(read_delivered_csv(spark, str(tmp_path))) == Counter(
        [
            ("1", "line\r"),
            ("2", "\r"),
            ("3", "line"),
            ("\r", None),
            ("5", long_value),
            ("6", "end\r"),
        ]
    )


def test_rejects_file_with_different_column_order(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(b"id,path,size\r\nx,a,2\r\n")
    (tmp_path / "2.csv").write_bytes(b"id,path,size,note\ny,b,3,id\n")
    assert read_delivered_csv(spark, str(tmp_path)).count() == 2
    (tmp_path / "3.csv").write_bytes(b"id,size,path\nz,4,c\n")
    with pytest.raises(Exception, match="another order"):
        read_delivered_csv(spark, str(tmp_path)).collect()


def test_only_first_record_of_file_is_treated_as_header(spark, tmp_path):
    header = "id,path,size,vehicle_id,firmware,note\n"
    (tmp_path / "2.csv").write_text(
        f"{header}b,b.avro,2,v,firmware,size\nsize,id,path\n{header}"
    )
    df = read_delivered_csv(spark, str(tmp_path))
    assert sorted(row.id for row in df.collect()) == ["b", "id", "size"]
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 1
    (tmp_path / "1.csv.gz").write_bytes(
        gzip.compress('\ufeff"path","id"\r\na,b\n'.encode())
    )
    with pytest.raises(ValueError, match="another order in .*1.csv.gz"):
        read_delivered_csv(spark, str(tmp_path))


def test_missing_table_reads_as_empty_but_other_errors_propagate(spark, tmp_path):
    def read_table(path: str):
        return read_or_empty(spark, path, partial(read_csv, spark), text_schema("id"))

    assert (
        read_table(str(tmp_path / "absent")).collect()
        == read_table(str(tmp_path)).collect()
        == []
    )
    with pytest.raises(Exception, match="nowhere"):
        read_table("nowhere://ledger")
