"""CSV upload parsing on built lines that cover every kind of dirty line."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from txnrisk.sources.csv_upload import parse_upload_lines, typed_columns

HEADER = "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFraud,isFlaggedFraud"
REORDERED = "nameOrig,step,type,amount,oldbalanceOrg,newbalanceOrig,nameDest,oldbalanceDest,newbalanceDest,isFlaggedFraud,isFraud,channel"

# Made up for the test: two small uploads with the dirt the feed is known to carry.
LINES = [
    ("a.csv", 1, HEADER + "\r"),
    ("a.csv", 2, "1,TRANSFER,100.50,C1,200.00,99.50,C2,0.00,100.50,1,0\r"),
    ("a.csv", 3, '2," CASH_OUT","1,234.50",C3,1.5E7,n/a,C4,,0,yes,0'),
    ("a.csv", 4, ""),
    ("a.csv", 5, HEADER),
    ("a.csv", 6, "3,PAYMENT,5.0,C5"),
    ("a.csv", 7, "4,DEBIT,-3,C6,abc,NULL,M1,-,0.0,2,0"),
    ("a.csv", 8, "4,DEBIT,-3,C6,abc,NULL,M1,-,0.0,2,0"),
    ("b.csv", 1, REORDERED),
    ("b.csv", 2, "C7,5,transfer,10,20,10,C8,0,10,0,true,web"),
    ("b.csv", 3, "C9,6,TRANSFER,1e3,.5,0,C10,0,1000,0,1,app,extra"),
]


@pytest.fixture()
def lines(spark):
    rows = [(i, f, n, text) for i, (f, n, text) in enumerate(LINES)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_outcomes_account_for_every_line(lines):
    parsed = parse_upload_lines(lines)
    outcomes = {(r.file_name, r.line_no): r.outcome for r in parsed.outcomes.collect()}
    assert len(outcomes) == len(LINES)
    assert outcomes[("a.csv", 1)] == "skipped_header" and outcomes[("a.csv", 5)] == "skipped_header"
    assert outcomes[("a.csv", 4)] == "skipped_empty"
    assert outcomes[("a.csv", 6)] == "field_count" and outcomes[("b.csv", 3)] == "field_count"
    assert parsed.text.count() + parsed.quarantine.count() + sum(v.startswith("skipped") for v in outcomes.values()) == len(LINES)


def test_typed_values(lines):
    rows = {(r.file_name, r.line_no): r for r in typed_columns(parse_upload_lines(lines).text).collect()}
    first = rows[("a.csv", 2)]
    assert (first.step, first.type, first.amount, first.isFraud, first.newbalanceDest) == (1, "TRANSFER", 100.5, 1, 100.5)
    quoted = rows[("a.csv", 3)]
    assert quoted.type == " CASH_OUT" and quoted.amount is None and quoted.oldbalanceOrg == 1.5e7
    assert quoted.newbalanceOrig is None and quoted.oldbalanceDest is None and quoted.isFraud is None
    repeated = [k for k in rows if k[0] == "a.csv" and k[1] in (7, 8)]
    assert len(repeated) == 2 and rows[("a.csv", 7)].isFraud == 2 and rows[("a.csv", 7)].amount == -3.0
    assert rows[("a.csv", 7)].oldbalanceOrg is None
    mapped = rows[("b.csv", 2)]
    assert (mapped.nameOrig, mapped.step, mapped.type, mapped.isFlaggedFraud, mapped.isFraud) == ("C7", 5, "transfer", 0, None)


def test_strict_mode_raises(lines, spark):
    typed = typed_columns(parse_upload_lines(lines).text, strict=True)
    with pytest.raises(PySparkException):
        typed.collect()
    clean = lines.where((F.col("file_name") == "a.csv") & (F.col("line_no") <= 2))
    assert len(typed_columns(parse_upload_lines(clean).text, strict=True).collect()) == 1


def test_written_upload_accounts_for_every_line(spark, sf_mid, tmp_path):
    from txnrisk.plans import ingest

    out = str(tmp_path / "ingest")
    outcomes = {r.outcome: r.lines for r in ingest.write_ingest(spark, sf_mid, out).collect()}
    clean = spark.read.parquet(f"{out}/clean").count()
    quarantined = spark.read.parquet(f"{out}/quarantine").count()
    lines = spark.read.parquet(f"{sf_mid}/transfer_csv.parquet").count()
    skipped = sum(v for k, v in outcomes.items() if k.startswith("skipped"))
    assert clean == outcomes["parsed"] and quarantined == outcomes.get("field_count", 0)
    assert clean + quarantined + skipped == lines
    # a rerun replaces the output instead of adding to it
    ingest.write_ingest(spark, sf_mid, out)
    assert spark.read.parquet(f"{out}/clean").count() == clean
