"""Landing-folder readers on small files the test writes (all values made up)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from starloader.sources.headers import FirstLines


def _write(folder: str, name: str, text: str, newline: str = "\n") -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as f:
        f.write(text.replace("\n", newline))


@pytest.fixture()
def landing():
    d = tempfile.mkdtemp(prefix="landing-")
    _write(d, "orders_2025-11-07.csv",
           "order_id,customer_id,product_id,order_date,quantity,unit_price,status,discount_code\n"
           'O1,C1,P1,2025-11-07,2,19.99,pending,"SAVE,10"\n'
           "O2,C2,P2,2025-11-07,0,5.00,shipped,\n")
    _write(d, "orders_2025-11-08.csv",
           "customer_id,order_id,order_date,product_id,status,unit_price,quantity\n"
           "C3,O3,2025-11-08,P3,delivered,7.50,1\n", newline="\r\n")
    _write(d, "orders_2025-11-09.csv",
           "order_id,customer_id,product_id,order_date,quantity,unit_price,status\n")
    _write(d, "notes.txt", "not an order file\n")
    _write(d, "archive/orders_2025-11-10.csv",
           "order_id,customer_id,product_id,order_date,quantity,unit_price,status\n"
           "O9,C9,P9,2025-11-10,1,1.00,pending\n")
    return d


def test_first_lines_are_read_alone(spark, tmp_path):
    for name, data in {"a.csv": b"x,y\r\n1,2\r\n", "b.csv": b"", "c.csv": b"h" * 40_000,
                       "d.txt": b"no"}.items():
        (tmp_path / name).write_bytes(data)
    (tmp_path / "deeper").mkdir()
    spark.dataSource.register(FirstLines)
    got = spark.read.format("first_lines").option("pattern", "*.csv").load(str(tmp_path)).collect()
    assert sorted((os.path.basename(r.path), r.line) for r in got) == \
        [("a.csv", "x,y"), ("b.csv", ""), ("c.csv", "h" * 40_000)]
    assert spark.read.format("first_lines").load(f"{tmp_path}/absent").count() == 0
