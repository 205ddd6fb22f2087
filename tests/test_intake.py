"""Text extracts, onboarding, feed profiles, stored records and catalogue access on small made-up inputs."""

from __future__ import annotations

import statistics
from functools import reduce

import pytest

from stratum.plans import access, onboarding
from stratum.sources import extracts
from stratum.sources.landed import BUSINESS, SchemaMismatch


def test_extract_files_give_typed_rows_and_problems(spark, tmp_path):
    """The extract's lines, two of them damaged, are made up."""
    good = ['2,T-1,C-1,"P,1",2024-01-05,,SEV1,"say ""hi""\nthere",4.50,8.00,true,false,4.20', "3,T-2,C-1,,2024-01-06,2024-01-07,SEV2,x,,,,,"]
    bad = ["4,T-3,C-2,P,soon,2024-13-40,SEV1,x,much,8.00,perhaps,false,1.00", "5,T-4,C-2,P"]
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join(good + bad) + "\n")
    read = extracts.read_extracts(spark, str(tmp_path / "in"), "support_tickets")
    report = extracts.take_in(read, "support_tickets", str(tmp_path / "out"))
    assert {(r.column_name, r.reason, r.bad_values, *r.examples) for r in report.collect()} == {
        ("opened_date", "invalid date", 1, "soon"), ("closed_date", "invalid date", 1, "2024-13-40"),
        ("resolution_hours", "invalid number", 1, "much"), ("sla_met", "invalid flag", 1, "perhaps"), ("*", "malformed line", 1)}
    rows = {r.src_line: r for r in extracts.sound_rows(spark, "support_tickets", str(tmp_path / "out")).collect()}
    assert set(rows) == {2, 3} and rows[2].product_code == "P,1" and rows[2].category == 'say "hi"\nthere'
    assert rows[2].sla_met is True and str(rows[2].resolution_hours) == "4.50" and rows[3].product_code is None
    (tmp_path / "in" / "b.csv").write_text("")
    with pytest.raises(extracts.EmptyExtract, match="b.csv"):
        extracts.read_extracts(spark, str(tmp_path / "in"), "support_tickets")


def test_problems_are_found_with_one_parse_of_each_record(spark):
    """The lines, one of them damaged, are made up."""
    lines = spark.createDataFrame([("a.csv", "2,T-1,C-1,P,2024-01-05,,SEV1,x,4.50,8.00,true,false,4.20"),
                                   ("a.csv", "3,T-2,C-1,P,soon,,SEV1,x,much,8.00,true,false,4.20")], "src_file string, record string")
    found = extracts.problems_of(extracts.checked(extracts.records_of(lines, "support_tickets"), "support_tickets"), "support_tickets")
    assert sorted(tuple(r)[2:] for r in found.collect()) == [(3, "opened_date", "soon", "invalid date"), (3, "resolution_hours", "much", "invalid number")]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv") == 1


def test_onboarding_continues_ids_and_carries_references(spark):
    def frame(table, rows):
        schema = ", ".join(f"{c} string" for c, _ in BUSINESS[table])
        width = len(BUSINESS[table])
        return spark.createDataFrame([tuple(r + ("v",) * (width - len(r))) for r in rows], schema)

    accounts, contracts = frame("accounts", [("b",), ("a",)]), frame("subscriptions", [("s2", "b"), ("s1", "a"), ("s3", "a")])
    in_use = {"accounts": frame("accounts", [("CUST-00000009",), ("none",)]), "subscriptions": frame("subscriptions", [("SUB-9999999999", "x")])}
    got = onboarding.onboarded({"accounts": accounts, "subscriptions": contracts}, in_use)
    assert {tuple(r) for r in onboarding.id_mapping(got).collect()} == {
        ("accounts", "a", "CUST-00000010", "CUST-00000010"), ("accounts", "b", "CUST-00000011", "CUST-00000011"),
        ("subscriptions", "s1", "SUB-10000000000", "CUST-00000010"), ("subscriptions", "s2", "SUB-10000000001", "CUST-00000011"),
        ("subscriptions", "s3", "SUB-10000000002", "CUST-00000010")}
    assert got["subscriptions"].columns == ["old_id", *contracts.columns]
    with pytest.raises(onboarding.UnmappedReference, match="z"):
        onboarding.onboarded({"accounts": accounts, "subscriptions": frame("subscriptions", [("s", "z")])}, in_use)
    with pytest.raises(SchemaMismatch, match="industry"):
        onboarding.onboarded({"accounts": accounts.drop("industry")}, in_use)
