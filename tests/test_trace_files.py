"""Trace file ingestion tests. All input lines, including malformed ones, are synthetic."""

import csv
import gzip
import io
import logging

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crestcast.functions.records import MISSING_TOKENS
from crestcast.plans.ingest import ingest_traces, load_trace_files
from crestcast.schemas import TABLE_SCHEMAS, TRACE_SCHEMAS
from crestcast.sources.tables import Tables
from crestcast.sources.trace_files import (
    TraceFiles,
    accepted_rows,
    land_traces,
    rejected_lines,
)
from tests.support import (
    SPARK_ERRORS,
    add_file,
    assert_tables_equal,
    get_file_mtimes,
    rows,
    write_tables,
)

SAMPLE_LINE_BY_KIND = {
    "jobs": "j,i,u,done,1,2",
    "tasks": "j,t,1,done,1,2,100,4,50,T4",
    "instances": "j,t,n,w,i,done,1,2,m",
    "sensors": "j,t,w,i,m,card0,1,2,3,4,5,6,7,8,9,10",
    "machines": "m,T4,96,512,2",
}


def make_machine_lines(spark, line_texts):
    lines = [(line_id, "machines", text) for line_id, text in enumerate(line_texts)]
    return spark.createDataFrame(lines, TABLE_SCHEMAS["landed_lines"])


FIELDS = st.text('a ,"\\é🚀N', max_size=6) | st.sampled_from(MISSING_TOKENS)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(st.tuples(FIELDS, FIELDS, st.booleans()), min_size=40, max_size=80))
def test_string_fields_round_trip_through_csv(spark, records):
    line_texts = []
    for *fields, quote_all in records:
        buffer = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(buffer, lineterminator="", quoting=quoting).writerow(
            [*fields, 1, 2, 3]
        )
        line_texts.append(buffer.getvalue())
    parsed_df = accepted_rows(make_machine_lines(spark, line_texts), "machines")
    assert rows(parsed_df, "line_id", "machine", "gpu_type") == [
        (line_id, *(None if field in MISSING_TOKENS else field for field in record[:2]))
        for line_id, record in enumerate(records)
    ]


def test_only_ascii_decimals_parse_as_numbers(spark):
    valid_cases = {
        "8": 8,
        " 8.0e+00 ": 8,
        "-.5": -0.5,
        "+1.": 1,
        '"2E1"': 20,
        "nan": None,
        '""': None,
    }
    invalid_cases = [
        "Infinity",
        "1d",
        "0x10",
        "1e",
        ".",
        "1 2",
        "٣",
        " ",
        " NA",
        "\t1",
        "1_000",
        "1 ",
    ]
    lines_df = make_machine_lines(
        spark, [f"m,T4,1,2,{field}" for field in (*valid_cases, *invalid_cases)]
    )
    accepted_df = accepted_rows(lines_df, "machines")
    rejected_df = rejected_lines(lines_df)
    assert rows(accepted_df, "line_id", "cap_gpu") == list(
        enumerate(valid_cases.values())
    )
    assert rows(rejected_df, "reason", "bad_column") == [
        ("bad_number", "cap_gpu")
    ] * len(invalid_cases)


def test_rejected_lines_report_first_validation_error(spark):
    line_texts = [
        "m,T4,1,2,3,",
        "m,T4,x",
        '"m,T4",1,2,3',
        "machine,gpu_type,a,b,c",
        "",
        None,
        ",,,,",
    ]
    rejected_df = rejected_lines(make_machine_lines(spark, line_texts))
    assert rows(rejected_df, "line_id", "n_fields", "reason", "bad_column") == [
        (0, 6, "field_count", None),
        (1, 3, "field_count", None),
        (2, 4, "field_count", None),
        (3, 5, "bad_number", "cap_cpu"),
    ]


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('1 ",N', max_size=3), min_size=4, max_size=5), min_size=100
    )
)
def test_every_line_is_accepted_or_rejected_with_reason(spark, records):
    lines_df = make_machine_lines(spark, [",".join(fields) for fields in records])
    rejected = rows(rejected_lines(lines_df), "line_id", "n_fields", "bad_column")
    accepted = rows(accepted_rows(lines_df, "machines"), "line_id")
    assert sorted(row[0] for row in accepted + rejected) == list(range(len(records)))
    assert all(
        (n_fields == 5) == (bad_column is not None)
        for _, n_fields, bad_column in rejected
    )


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a,"' * 50_000
    line = '"{}",T4,1,2,3'.format(name.replace('"', '""'))
    assert rows(
        accepted_rows(make_machine_lines(spark, [line]), "machines"), "machine"
    ) == [(name,)]


def test_land_traces_round_trips_and_is_idempotent(spark, invented_dir, tmp_path):
    tables = Tables(spark, invented_dir)
    trace_files = TraceFiles(spark, land_traces(tables, str(tmp_path)))
    for kind in TRACE_SCHEMAS:
        assert_tables_equal(trace_files[f"trace_{kind}"], tables[f"trace_{kind}"])
    mtimes_before = get_file_mtimes(tmp_path)
    land_traces(tables, str(tmp_path))
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_land_traces_preserves_null_like_and_multiline_strings(spark, tmp_path):
    names = [
        None,
        *MISSING_TOKENS,
        "two\nlines",
        "two\r\nlines",
        "a\rb",
        " ",
        "#x",
        '"',
        "\\",
    ]
    machines = [
        {"machine": name, "gpu_type": name, "cap_gpu": 1 / 3} for name in names
    ] + [{}]
    tables = Tables(spark, write_tables(tmp_path, trace_machines=machines))
    trace_files = TraceFiles(spark, land_traces(tables, str(tmp_path)))
    assert_tables_equal(trace_files["trace_machines"], tables["trace_machines"])


def test_raw_file_read_parses_all_records_or_fails(spark, tmp_path):
    machines_path = tmp_path / "site_machine_spec.csv"
    machines_path.write_text('m,T4,96,512,2\n\n"m,2",NA,8.0e+00,nan,\n')
    assert rows(TraceFiles(spark, str(tmp_path))["trace_machines"]) == [
        ("m", "T4", 96, 512, 2),
        ("m,2", None, 8, None, None),
    ]
    machines_path.write_text("m,T4,96,512,2\nm,T4,many,512,2\n")
    with pytest.raises(SPARK_ERRORS, match="not a record of machines.*many"):
        TraceFiles(spark, str(tmp_path))["trace_machines"].select("cap_gpu").collect()


def test_load_isolates_failures_and_rerun_loads_only_failed_kinds(
    spark, tmp_path, caplog
):
    input_dir = tmp_path / "files"
    output_dir = tmp_path / "tables"
    input_dir.mkdir()
    for kind in ("jobs", "tasks", "instances"):
        (input_dir / f"site_{kind[:-1]}_table.csv").write_text(
            f"{SAMPLE_LINE_BY_KIND[kind]}\r\nbroken\r\n"
        )
    (input_dir / "sensors.csv.gz").write_bytes(b"not gzip")

    with caplog.at_level(logging.ERROR):
        first_result = load_trace_files(spark, str(input_dir), str(output_dir))
    assert set(first_result.failures) == {"sensors", "machines"}
    assert "could not load the sensors" in caplog.text
    counts_df = first_result.profile.select(
        "file_kind", "n_rows", "n_rejected"
    ).distinct()
    assert rows(counts_df) == [("instances", 1, 1), ("jobs", 1, 1), ("tasks", 1, 1)]
    quarantined_df = spark.read.parquet(f"{output_dir}/quarantine/jobs.parquet")
    assert rows(quarantined_df, "line_text") == [("broken",)]

    mtimes_before = get_file_mtimes(output_dir / "trace_jobs.parquet")
    (input_dir / "sensors.csv.gz").write_bytes(
        gzip.compress(SAMPLE_LINE_BY_KIND["sensors"].encode())
    )
    (input_dir / "machines.csv").write_text(SAMPLE_LINE_BY_KIND["machines"])
    second_result = load_trace_files(spark, str(input_dir), str(output_dir))
    assert (second_result.failures, second_result.profile.count()) == ({}, 46)
    assert get_file_mtimes(output_dir / "trace_jobs.parquet") == mtimes_before
    assert rows(Tables(spark, str(output_dir))["trace_machines"]) == [
        ("m", "T4", 96, 512, 2)
    ]


def test_load_raises_when_no_trace_files_exist(spark, tmp_path):
    with pytest.raises(ExceptionGroup):
        load_trace_files(spark, str(tmp_path), str(tmp_path / "tables"))


def test_ingest_is_idempotent(spark, invented_dir, tmp_path):
    first_result = ingest_traces(spark, invented_dir, str(tmp_path)).toArrow()
    mtimes_before = get_file_mtimes(tmp_path)
    assert_tables_equal(ingest_traces(spark, invented_dir, str(tmp_path)), first_result)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ingest_reloads_after_append_and_raises_for_failed_kind(spark, tmp_path):
    line = {
        "line_id": 1,
        "file_kind": "machines",
        "line_text": SAMPLE_LINE_BY_KIND["machines"],
    }
    data_dir = write_tables(tmp_path, landed_lines=[line])
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "trace_jobs.parquet").write_text("somebody else's")
    for n_machines in (1, 2):
        with pytest.raises(ExceptionGroup, match="not loaded: jobs"):
            ingest_traces(spark, data_dir, str(output_dir))
        assert Tables(spark, str(output_dir))["trace_machines"].count() == n_machines
        add_file(tmp_path, "landed_lines", [{**line, "line_id": 1 + n_machines}])
