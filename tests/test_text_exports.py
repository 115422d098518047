"""Reading CSV export files gives the same lines, numbering and reports as the line tables."""

import os
import tempfile
from ledgerlens.sources.text_exports import read_export_files


def write_exports(folder, files):
    for name, lines, ending in files:
        path = os.path.join(folder, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", newline="") as out:
            out.write("".join(line + ending for line in lines))


def test_scam_report_files_parse_like_the_table(spark):
    from ledgerlens.sources.scams import parse_scam_reports
    from ledgerlens.sources.text_exports import read_scam_documents

    folder = tempfile.mkdtemp(prefix="ledgerlens-scams-")
    # Made-up reports: escaped non-ASCII text, a padded upper-case address, a null list, a bad id.
    docs = [
        '{"id": 7, "name": "claim-reward.example", "url": "https://claim-reward.example", "category": "Phishing", '
        '"description": "P\\u00e1gina falsa", "addresses": [" 0xABC ", "0xdef"], "status": "Active "}',
        '{"id": 8, "category": "Scamming", "addresses": null, "status": "offline"}',
        '{"id": "9", "category": "Scamming"}',
    ]
    with open(os.path.join(folder, "scams.json"), "w") as out:
        out.write("\n".join(docs) + "\n")
    reports = {r.id: r for r in parse_scam_reports(read_scam_documents(spark, folder)).collect()}
    assert set(reports) == {7, 8}
    assert reports[7].description == "Página falsa"
    assert reports[7].addresses == [" 0xABC ", "0xdef"]
    assert reports[8].addresses is None and reports[8].name is None


def test_line_numbers_do_not_depend_on_how_a_file_is_split(spark):
    folder = tempfile.mkdtemp(prefix="ledgerlens-exports-")
    name = "transactions/export_date=2015-09-02/file-000-00000.csv"
    lines = [f"line {i}" * (i % 7) for i in range(3000)]
    write_exports(folder, [(name, lines, "\r\n")])
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "5000")
    try:
        rows = read_export_files(spark, folder, line_sep=None).orderBy("line_no").collect()
    finally:
        spark.conf.set(setting, before)
    assert [(r.line_no, r.line) for r in rows] == [(i + 1, line) for i, line in enumerate(lines)]
