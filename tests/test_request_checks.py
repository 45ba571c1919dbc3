import io
import json

import numpy as np
from pyspark.sql import functions as F

from photoz.functions.columns import RAW_FIELDS
from photoz.sources.requests import parse_tabular, route


def npy(shape, dtype="float32"):
    buf = io.BytesIO()
    np.save(buf, np.ones(shape, dtype=dtype))
    return buf.getvalue()


def test_field_parsing_and_routes(spark):
    full = {f: 1.0 for f in RAW_FIELDS}
    three = {f: v for f, v in list(full.items())[3:]}
    four = {f: v for f, v in list(full.items())[4:]}
    sentinels = {f: -9999 for f in RAW_FIELDS}
    with_null = dict(full, dered_u=None)
    rows = [(1, json.dumps(full)), (2, json.dumps(three)), (3, json.dumps(four)), (4, json.dumps(sentinels)),
            (5, '{"dered_u": 1.0, "dered_g"'), (6, json.dumps(dict(full, dered_r="n/a"))), (7, None),
            (8, json.dumps(dict(full, extra_key=3))), (9, json.dumps(with_null)), (10, "[1, 2]")]
    df = spark.createDataFrame(rows, "request_id long, tabular string")
    out = {r["request_id"]: r for r in parse_tabular(df).withColumn(
        "route", route(F.col("n_absent"), F.col("status"))).collect()}
    assert (out[1]["status"], out[1]["n_absent"], out[1]["route"]) == ("ok", 0, "fusion")
    assert (out[2]["n_absent"], out[2]["route"]) == (3, "fusion")
    assert (out[3]["n_absent"], out[3]["route"]) == (4, "image_only")
    assert (out[4]["n_absent"], out[4]["route"], out[4]["dered_u"]) == (0, "fusion", -9999.0)
    assert out[5]["status"] == "invalid_json" and out[10]["status"] == "invalid_json"
    assert out[6]["status"] == "invalid_field"
    assert (out[7]["status"], out[7]["route"]) == ("absent", "image_only")
    assert out[8]["status"] == "ok" and out[9]["n_absent"] == 1
