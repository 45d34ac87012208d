"""Landing-file splitting and decoding, against a plain-Python reading of the same rules."""

import datetime as dt
import json
import os

import duckdb

from snapwright.plans import intake

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

# Made-up landing payloads for the tests, one per case.
OBJ = '{\r\n  "txt_detl_idt_pedi_pgto": "A1",\r\n  "dat_atui": "2024-01-01T00:00:00Z",\r\n  "list_item_pedi": [{"qtd_item_pedi": 2, "vlr_prod": 3}]\r\n}'
ARR = '[{"txt_detl_idt_pedi_pgto": "B1"}, {"txt_detl_idt_pedi_pgto": "B2", "extra": {"x": 1}}]'
LINES = '{"txt_detl_idt_pedi_pgto": "C1"}\n\n{"txt_detl_idt_pedi_pgto": "C2"}\n{"txt_detl_idt_pedi_pgto": \n'
BAD_TYPE = '{"txt_detl_idt_pedi_pgto": "D1", "list_item_pedi": [{"qtd_item_pedi": "2"}]}'
NO_ID = '{"dat_atui": "2024-01-01T00:00:00Z"}'
TRUNCATED = '{\r\n  "txt_detl_idt_pedi_pgto": "E1",\r\n'
UNKNOWN = '{"txt_detl_idt_pedi_pgto": "F1", "zz": 1, "list_envo": [{"cod_venr": "S", "yy": 2, "list_item_envo": [{"ww": 3}]}]}'


def _files(spark, payloads):
    return spark.createDataFrame(
        [(f"in/{i}.json", T0 + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)],
        "file_name string, modified_at timestamp, payload string",
    )


def _python_split(payload):
    if payload is None or payload.strip() == "":
        return "empty", []
    try:
        v = json.loads(payload)
        if isinstance(v, dict):
            return "object", [(1, v, True)]
        if isinstance(v, list):
            return "array", [(i + 1, e, True) for i, e in enumerate(v)]
    except ValueError:
        pass
    lines = [line for line in payload.split("\n") if line.strip()]
    try:
        first_ok = isinstance(json.loads(lines[0]), dict)
    except ValueError:
        first_ok = False
    if not first_ok:
        return "malformed", [(0, None, False)]
    out = []
    for i, line in enumerate(lines):
        try:
            out.append((i + 1, json.loads(line), True))
        except ValueError:
            out.append((i + 1, None, False))
    return "lines", out


def test_rejects_are_stored_with_their_raw_text(spark, sf0001):
    listed = intake.reject_quarantine(spark, sf0001)
    (folder,) = {os.path.dirname(path) for path in listed.inputFiles()}
    stored = spark.read.parquet(folder)
    assert listed.columns == ["file_name", "record_no", "reason"]
    assert stored.count() == listed.count() > 0
    assert stored.where("text is null").count() == 0
