import json

import pytest
from pyspark.sql import functions as F

from tableload.config import JobConfig, flatten_read_options, parse_config_column, paths_overlap
from tableload.errors import ConfigInvalid, ConfigMissing, SourceEqualsTarget


def doc(**loads):
    base = {
        "extracts": {
            "src_table": "events",
            "src_format": "PARQUET",
            "src_path": "/land/events",
            "read_max": "",
            "read_after_checkpoint": "",
            "read_options": {"options": {"mergeSchema": "false"}, "sep": ";"},
            "checkpoint_info": {"catalog": "", "schema": "ops", "table": "log",
                                "file_field": "file_name", "table_field": "table_name"},
        },
        "transforms": {
            "remove_spaces": {"func_location": "", "Column_List": ["props"]},
            "standardize_date": {"func_location": "", "Column_List": ["d"],
                                 "params": {"dt_src_format": "yyyyMMdd", "dt_target_format": ""}},
        },
        "loads": {"tgt_catalog": "", "tgt_schema": "db", "tgt_table": "events",
                  "tgt_table_type": "Managed", "tgt_location": "",
                  "load_params": {"mode": "APPEND", "format": "parquet"}},
    }
    base["loads"].update(loads)
    return base


def test_parse_normalises():
    cfg = JobConfig.from_dict(doc())
    assert cfg.src_format == "parquet"
    assert cfg.read_mode == "incremental"
    assert cfg.save_mode == "append"
    assert cfg.read_options == {"sep": ";", "mergeSchema": "false"}
    assert [s.name for s in cfg.transforms] == ["remove_spaces", "standardize_date"]
    assert cfg.target_name == "`db`.`events`"
    assert cfg.log_key == "EVENTS"


def test_read_modes():
    d = doc()
    d["extracts"]["read_max"] = "TRUE"
    assert JobConfig.from_dict(d).read_mode == "latest"
    d["extracts"]["read_max"] = "false"
    d["extracts"]["read_after_checkpoint"] = "False"
    assert JobConfig.from_dict(d).read_mode == "snapshot"
    d["extracts"]["src_format"] = "delta"
    assert JobConfig.from_dict(d).read_mode == "snapshot"


def test_external_overlap_rejected():
    with pytest.raises(SourceEqualsTarget):
        JobConfig.from_dict(doc(tgt_table_type="EXTERNAL", tgt_location="/land/events/"))
    with pytest.raises(SourceEqualsTarget):
        JobConfig.from_dict(doc(tgt_table_type="external", tgt_location="/land"))
    cfg = JobConfig.from_dict(doc(tgt_table_type="external", tgt_location="/bronze/events"))
    assert cfg.tgt_location == "/bronze/events"


def test_paths_overlap():
    assert paths_overlap("/a/b", "/a/b/")
    assert paths_overlap("/a/b/c", "/a/b")
    assert not paths_overlap("/a/bc", "/a/b")


def test_invalid_configs(tmp_path):
    with pytest.raises(ConfigInvalid):
        JobConfig.from_text('{"extracts": {"src_table": "x",}}')
    d = doc()
    d["loads"]["tgt_schmea"] = d["loads"].pop("tgt_schema")
    with pytest.raises(ConfigInvalid):
        JobConfig.from_dict(d)
    with pytest.raises(ConfigInvalid):
        JobConfig.from_dict(doc(load_params={"mode": "upsert", "format": "parquet"}))
    with pytest.raises(ConfigMissing):
        JobConfig.from_path(str(tmp_path / "absent.json"))
    p = tmp_path / "ok.json"
    p.write_text(json.dumps(doc()))
    assert JobConfig.from_path(str(p)).src_table == "events"


def test_flatten_options():
    assert flatten_read_options({}) == {}
    assert flatten_read_options({"options": {}}) == {}
    assert flatten_read_options({"header": True}) == {"header": "true"}


def test_parse_config_column_strict(spark):
    good = json.dumps(doc())
    # Made-up broken documents: a trailing comma, single quotes, an array.
    rows = [(1, good), (2, good[:-1] + ",}"), (3, "{'a': 1}"), (4, "[1]"), (5, "")]
    df = spark.createDataFrame(rows, "config_id bigint, config_text string")
    out = {r["config_id"]: r for r in parse_config_column(df).collect()}
    assert out[1]["valid"] and not any(out[i]["valid"] for i in (2, 3, 4, 5))
    assert out[1]["transform_names"] == ["remove_spaces", "standardize_date"]
    assert out[1]["read_mode"] == "incremental"
