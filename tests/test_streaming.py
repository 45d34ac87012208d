"""Streaming jobs on small landing folders built by the tests.

Every payload below is made up for the tests.
"""

import bz2
import datetime as dt
import gzip
import json
import os
import tempfile

import pytest

from snapwright.plans import marketplace as m
from snapwright.sources import lake
from snapwright.sources.lake import JobLayout
from snapwright.sources.schema import RAW_SNAPSHOT
from snapwright.streaming.tables import parts_to_merge
from tests.rows import item, shipment, snap

BASE = 1_700_000_000


def _wire(order_id, updated_at, status, items=(("SKU-1", "S1", "Shop", 10.0, 1),), ships=0, **extra):
    rec = {
        "txt_detl_idt_pedi_pgto": order_id, "cod_idef_clie": "C1", "dat_hor_tran": "2024-01-01T00:00:00.000Z",
        "dat_atui": updated_at, "stat_pgto": "PAID", "stat_pedi": status,
        "list_item_pedi": [
            {"nom_item": "Thing", "cod_ofrt_ineo_requ": "o", "vlr_oril": p, "vlr_prod": p, "vlr_prod_ofrt_desc": 0.0,
             "qtd_item_pedi": q, "idt_venr": s, "nom_venr": n, "idt_vrne_venr": f"{s}_{k}", "cod_vrne_prod": k}
            for k, s, n, p, q in items
        ],
        "list_envo": [{"cod_tipo_entg": "STANDARD", "cod_venr": "S1", "nom_stat_entg": status,
                       "list_item_envo": [{"cod_prod": "SKU-1", "cod_prod_venr": "S1_SKU-1", "qtd_prod": 1,
                                           "stat_entg": status}]}] * ships,
    }
    rec.update(extra)
    return rec


# (name, payload, arrival order); versions arrive out of order on purpose.
FILES = [
    ("a/1.json", json.dumps(_wire("O1", "2024-01-03T00:00:00.000Z", "SENT", ships=1), indent=2).replace("\n", "\r\n")),
    ("a/2.json", json.dumps([_wire("O1", "2024-01-01T00:00:00Z", "PAID", items=(("SKU-9", "S2", "Other", 5.0, 2),)),
                             _wire("O2", "2024-01-02T00:00:00.000Z", "PAID", zz=1)])),
    ("b/3.json", ""),
    ("b/4.json", "[]"),
    ("b/5.json", '{"txt_detl_idt_pedi_pgto": "O3", '),
    ("c/6.json", "\n".join(json.dumps(r) for r in [
        _wire("O2", "2024-01-05T00:00:00.000Z", "DELIVERED", ships=1),
        _wire(None, "2024-01-05T00:00:00.000Z", "DELIVERED"),
        _wire("O4", "2024-01-05T00:00:00.000Z", "PAID", items=(("SKU-1", None, "Shop", 10.0, 1),)),
    ])),
    ("c/7.json", json.dumps(_wire("O5", "2024-01-01T00:00:00.000Z", "PAID")).replace('"qtd_item_pedi": 1', '"qtd_item_pedi": "1"')),
    ("d/8.json", json.dumps(_wire("O1", "2024-01-02T00:00:00.000Z", "BILLED"))),
]


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _landing(workdir):
    root = os.path.join(workdir, "landing")
    for i, (name, payload) in enumerate(FILES):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as fh:
            fh.write(payload)
        os.utime(path, (BASE + i, BASE + i))
    return root


def _files_df(spark):
    return spark.createDataFrame(
        [(name, dt.datetime.fromtimestamp(BASE + i, dt.timezone.utc), p) for i, (name, p) in enumerate(FILES)],
        "file_name string, modified_at timestamp, payload string",
    )


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


class Stop(Exception):
    """Raised on purpose to stop the stream between two writes."""


def test_two_jobs_under_one_root_do_not_share_anything():
    a = JobLayout("/lake", "one")
    b = JobLayout("/lake", "two")
    paths_a = {a.checkpoint, a.raw, a.rejects, a.landed, a.state("orders")} | {a.table(t) for t in lake.TABLE_SCHEMAS}
    paths_b = {b.checkpoint, b.raw, b.rejects, b.landed, b.state("orders")} | {b.table(t) for t in lake.TABLE_SCHEMAS}
    assert not paths_a & paths_b


def _snapshot_log(spark, workdir):
    """Snapshot rows as Parquet files that arrive in two-row batches, versions out of order."""
    rows = [
        snap(order_id="O1", updated_at="2024-01-03T00:00:00.000Z", status="SENT", shipments=[shipment()],
             items=[item(seller_name="New")]),
        snap(order_id="O2", updated_at="2024-01-02T00:00:00.000Z", status="PAID"),
        snap(order_id="O1", updated_at="2024-01-01T00:00:00.000Z", status="PAID", items=[item(seller_name="Old")]),
        snap(order_id="O2", updated_at="2024-01-04T00:00:00.000Z", status="delivered "),
        snap(order_id="O3", updated_at="bad", status="PAID", items=[item(seller_id="S9", seller_name=None)]),
        snap(order_id="O1", updated_at="2024-01-03T00:00:00.000Z", status="SENT", shipments=[shipment()],
             items=[item(seller_name="New")]),
    ]
    log = os.path.join(workdir, "log")
    for i in range(0, len(rows), 2):
        part = os.path.join(log, f"part={i // 2}")
        spark.createDataFrame(rows[i:i + 2], RAW_SNAPSHOT).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.utime(os.path.join(part, name), (BASE + i, BASE + i))
    return log, spark.createDataFrame(rows, RAW_SNAPSHOT)


def _written(root):
    return {path: os.path.getsize(path) for folder, _, names in os.walk(root) for name in names if name.endswith((".parquet", ".json")) for path in [os.path.join(folder, name)]}


def test_only_parts_of_about_one_size_are_merged():
    rows, written = [], 0
    for _ in range(2_000):
        rows.append(1)
        count = parts_to_merge(rows, 20)
        if count:
            rows[-count:] = [sum(rows[-count:])]
            written += rows[-1]
        assert len(rows) <= 20
    assert sum(rows) == 2_000
    assert written <= 5 * 2_000
