"""Readers of delivered files. All file contents are made up for the tests."""

from __future__ import annotations

from helpers import bag
from lakesift.sources import files


def _write(folder, name, text):
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(text)


def test_untyped_csv_keeps_headers_quotes_and_empty_fields(spark, workdir):
    _write(workdir, "a.csv", 'record_id,first_name,last_name,email,signup_date\n1,"Vell, Ana",Or,a@x.example,2025-01-02\n')
    _write(workdir, "b.csv", "record_id,first_name,last_name,email,signup_date\n\n007,,Ort, b@x.example ,02/01/2025\n")
    df = files.read_csv_untyped(spark, workdir)
    assert df.dtypes == [(f"_c{i}", "string") for i in range(5)]
    header = ("record_id", "first_name", "last_name", "email", "signup_date")
    assert bag(df.collect()) == bag([header, header, ("1", "Vell, Ana", "Or", "a@x.example", "2025-01-02"),
                                     ("007", None, "Ort", " b@x.example ", "02/01/2025")])


def test_xml_records_are_whole_or_set_aside(spark, workdir):
    good = "<COMPANY><COMPANY_ID>1</COMPANY_ID><NAME>Or &amp; Sons</NAME><PHONE> 12 </PHONE><COUNTRY>Peru</COUNTRY></COMPANY>"
    lacking = "<COMPANY><COMPANY_ID>2</COMPANY_ID><PHONE>n/a</PHONE><COUNTRY>Mali</COUNTRY></COMPANY>"
    cut = "<COMPANY><COMPANY_ID>3</COMPANY_ID><NAME>Cut off"
    _write(workdir, "a.xml", "\n".join(["<COMPANIES>", good, cut, lacking, "</COMPANIES>"]))
    df = files.read_xml_lines(spark, workdir)
    whole = df.where(f"{files.CORRUPT_COLUMN} is null").drop(files.CORRUPT_COLUMN)
    assert whole.dtypes == [("COMPANY_ID", "bigint"), ("NAME", "string"), ("PHONE", "string"), ("COUNTRY", "string")]
    assert {(r.COMPANY_ID, r.NAME, r.PHONE.strip(), r.COUNTRY) for r in whole.collect()} == {
        (1, "Or & Sons", "12", "Peru"), (2, None, "n/a", "Mali")}
    assert [tuple(r) for r in df.where(f"{files.CORRUPT_COLUMN} is not null").collect()] == [(None, None, None, None, cut)]
