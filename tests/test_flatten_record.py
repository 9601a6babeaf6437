"""Flattening landed records into dotted leaf paths, against a plain-Python walk."""

import json
import math

import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests import plain_feed as R
from trailcount import jobs
from trailcount.operators.parse import flatten_leaves
from trailcount.sources.landed import landed_objects


def walk(obj, prefix=""):
    for k, v in obj.items():
        path = f"{prefix}{k}"
        if isinstance(v, dict):
            yield from walk(v, path + ".")
        else:
            yield path, v


def as_json(v):
    """Arrays compare as JSON: numbers as floats, NaN equal to NaN."""
    if isinstance(v, list):
        return tuple(as_json(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, as_json(x)) for k, x in v.items()))
    if isinstance(v, R.Num):
        x = float(v)
        return "nan" if math.isnan(x) else x
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    return v


def want_leaves(lines):
    out = {}
    for ln in lines:
        try:
            rec = R.loads(ln["record"])
        except (ValueError, TypeError):
            continue
        if not isinstance(rec, dict):
            continue
        for path, v in walk(rec):
            key = (ln["file_name"], ln["line_no"], path)
            out[key] = as_json(v) if isinstance(v, list) else R.value_text(v)
    return out


def same_leaf(got, want):
    if isinstance(want, tuple):
        return got is not None and as_json(
            json.loads(got, parse_float=R.Num, parse_int=R.Num, parse_constant=R.Num)) == want
    return got == want


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_flatten_record(spark, data_dir, name):
    d = f"{data_dir}/{name}"
    lines = pd.read_parquet(f"{d}/landed_records.parquet").to_dict("records")
    rows = jobs.flatten_record(spark, d).collect()
    got = {(r["file_name"], r["line_no"], r["path"]): r["value"] for r in rows}
    want = want_leaves(lines)
    assert len(rows) == len(got)
    assert set(got) == set(want)
    bad = [k for k in want if not same_leaf(got[k], want[k])]
    assert not bad, [(k, got[k], want[k]) for k in bad[:5]]


def test_flatten_depth_and_empty_objects(spark):
    # Made-up lines for the test: deep nesting, empty objects, arrays of objects.
    texts = ['{"a": {"b": {"c": {"d": 1}}}, "e": {}, "f": [{"g": 1}], "h": null, "i": {"j": [], "k": "x"}}',
             '{"x": {"y": {"z": 2.50}}}']
    lines = spark.createDataFrame([Row(file_name="made/up.json", line_no=i + 1, landed_at=None, record=t)
                                   for i, t in enumerate(texts)],
                                  "file_name string, line_no int, landed_at timestamp_ntz, record string")
    got = {(r["line_no"], r["path"]): r["value"] for r in flatten_leaves(landed_objects(lines)).collect()}
    assert got == {(1, "a.b.c.d"): "1", (1, "f"): '[{"g":1}]', (1, "h"): None, (1, "i.j"): "[]",
                   (1, "i.k"): "x", (2, "x.y.z"): "2.50"}
    deep = lines.where("line_no = 1").withColumn("record", F.lit('{"k":' * 20 + "7" + "}" * 20))
    assert [(r["path"], r["value"]) for r in flatten_leaves(landed_objects(deep)).collect()] == [
        (".".join("k" * 20), "7")]
