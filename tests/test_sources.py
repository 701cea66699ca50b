"""Readers on small made-up files: archives, usage CSV exports, snapshots and exports."""

from __future__ import annotations

import csv
import io
import json
import os
import random
import zipfile
from meterline.sources.exports import read_usage_export, write_single_csv

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG = "http://schemas.openxmlformats.org/package/2006/relationships"


def _xlsx_with_shared_strings(rows):
    strings = sorted({v for row in rows for v in row if v is not None})
    index = {s: i for i, s in enumerate(strings)}
    sheet = "".join(
        f'<row r="{r}">' + "".join(
            f'<c r="{chr(65 + c)}{r}" t="s"><v>{index[v]}</v></c>' for c, v in enumerate(row) if v is not None)
        + "</row>" for r, row in enumerate(rows, start=1))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                                       f'<sheet name="S" sheetId="1" r:id="rId7"/></sheets></workbook>')
        zf.writestr("xl/_rels/workbook.xml.rels", f'<Relationships xmlns="{PKG}"><Relationship Id="rId7" '
                                                  f'Type="{REL}/worksheet" Target="worksheets/sheet9.xml"/>'
                                                  f'</Relationships>')
        zf.writestr("xl/sharedStrings.xml", f'<sst xmlns="{MAIN}">' + "".join(
            f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        zf.writestr("xl/worksheets/sheet9.xml", f'<worksheet xmlns="{MAIN}"><sheetData>{sheet}</sheetData></worksheet>')
    return buf.getvalue()


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f, lineterminator="\n")
        w.writerow(header)
        w.writerows(rows)


def test_usage_export_round_trip(spark, scratch):
    df = spark.createDataFrame([("c1", "Compute, big", "2025-02-01", "12.500000", "", ""),
                                ("c2", 'Say "hi"', "2025-02-01", "-1.000000", "", "1")],
                               "customer_id string, event_type_name string, datetime string, value string, "
                               "differentiator string, invoice string")
    write_single_csv(df, f"{scratch}/usage")
    back = read_usage_export(spark, f"{scratch}/usage").orderBy("customer_id").collect()
    assert [(r.event_type_name, str(r.value), r.differentiator, r.invoice) for r in back] == [
        ("Compute, big", "12.500000", "", ""), ('Say "hi"', "-1.000000", "", "1")]
    assert len([f for f in os.listdir(f"{scratch}/usage") if f.endswith(".csv")]) == 1
    assert back[0].customer_id == "c1"
