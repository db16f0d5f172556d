"""Small hand-built input tables for the unit tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shelfwise.sources.tables import SCHEMAS

END = dt.date(2026, 6, 30)
START = dt.date(2025, 7, 1)


def frame(spark, name, rows):
    """A DataFrame with the declared schema of table ``name``; missing fields are NULL."""
    schema = SCHEMAS[name]
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def line(user, parent, sku, day, gross, qty=1.0, net=None, cid3="c1", cid1="1100", order=None,
         shop=None, valid=True, hour=10, dt_=None):
    ts = dt.datetime.combine(day, dt.time(hour))
    return dict(user_id=user, parent_order_id=parent, order_id=order if order is not None else parent * 10,
                sku_id=sku, order_ts=ts, qty=qty, gross=gross, net=gross if net is None else net,
                valid=valid, shop_id=shop, cid1=cid1, cid3=cid3, dt=dt_ or day)


def sku(sku_id, cid3="c1", cid1="1100", channel_code=10, status=3001, spu=None, shop=None, dt_=END):
    return dict(sku_id=sku_id, sku_name=f"sku {sku_id}", spu_id=spu or sku_id, shop_id=shop,
                channel_code=channel_code, status=status, weight=1.0, cid1=cid1, cid2="c2", cid3=cid3, dt=dt_)
