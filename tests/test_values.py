"""Value checks on hand-made texts, including forms the landed feed does not carry."""

import pytest

import brute_force as bf
from tallyforge.functions.values import parse_amount, parse_bigint, parse_timestamp
from tallyforge.operators import audit
from tallyforge.schema import COLUMN_NAMES

TEXTS = [
    None, "", " ", "7", "007", "+7", "-7", " 7 ", "\t7\r", "7a", "x7", "7.0", "1e3", "１２",
    "9223372036854775807", "9223372036854775808", "-9223372036854775808", "#", "u?",
    "2022-01-02", "2022-01-02T03:04", "2022-01-02 03:04", "2022-01-02T03:04:05",
    "2022-01-02T03:04:05.1", "2022-01-02T03:04:05.123456", "2022-01-02T03:04:05.1234567",
    "2022-01-02T03:04:05.123Z", "2022-01-02Z", "2022-01-02 03:04:05Z", "2022-02-30",
    "2021-02-29", "2024-02-29T23:59:59.999999", "2022-01-02T24:00:00", "2022-01-02T23:60",
    "0000-01-01", "20220-01-01", "2022-1-2", "unknown", "2022-00-10", "2022-01-02  03:04",
    "50", "50.25", "50.255", "50.2555", " 50", "lots", "123456789012345", "1234567890123456",
    "-0.5", ".5", "5.", "+5", "-0", "0000000000000000000007", "2022-01-02T03:04:05.123456Z",
]


@pytest.mark.parametrize("parser,reference", [
    (parse_bigint, bf.p_bigint), (parse_timestamp, bf.p_ts), (parse_amount, bf.p_amount)])
def test_parsers_agree_with_plain_python(spark, parser, reference):
    df = spark.createDataFrame([(t,) for t in TEXTS], "raw string")
    got = [r[0] for r in df.select(parser(df["raw"])).collect()]
    want = [reference(t) for t in TEXTS]
    assert got == want


def test_each_text_is_parsed_once_for_its_value_and_its_flag(spark):
    lines = spark.createDataFrame([["7", "1", "2", "2022-01-02", None, "x"]],
                                  ", ".join(f"{c} string" for c in COLUMN_NAMES))
    typed = audit.add_typed_values(lines)
    assert typed.select("id_ok", "date_ok", "user_ok", "bounty_ok").first()[:] == (True, True, True, False)
    assert typed._jdf.queryExecution().optimizedPlan().toString().count("as timestamp_ntz)") <= 1


def test_no_group_is_taken_as_larger_than_its_file(spark, monkeypatch):
    bounds = []
    ranked = audit.row_number_in_groups
    monkeypatch.setattr(audit, "row_number_in_groups",
                        lambda *args, **more: bounds.append(more["total_rows"]) or ranked(*args, **more))
    lines = spark.createDataFrame([(f, n, None, None, None, None, None, None) for f, n in ("a1", "a2", "a3", "b1")],
                                  "file_name string, line_no string, " + ", ".join(f"{c} string" for c in COLUMN_NAMES))
    assert audit.audit_batch(lines, ["file_name"], ["line_no"]).count() == 4
    assert bounds == [3]
