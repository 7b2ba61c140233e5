"""Job configs: one JSON document per source table.

A config has three sections.  ``extracts`` says where and how to read
(``src_table``, ``src_format``, ``src_path``, ``read_max``,
``read_after_checkpoint``, ``deep_clone``, ``read_options`` and the
``checkpoint_info`` naming the ingestion log).  ``transforms`` lists named
transforms in the order to apply them.  ``loads`` names the target
(``tgt_catalog``, ``tgt_schema``, ``tgt_table``), its type (managed or
external, with ``tgt_location``) and the ``load_params`` save mode and format.

Two views are provided:

* :class:`JobConfig` -- one config on the driver, used to run a job.
* :func:`parse_config_column` -- a whole table of config documents parsed
  with ``from_json`` on the executors, used by the reports.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableload.errors import ConfigInvalid, ConfigMissing, SourceEqualsTarget

SAVE_MODES = ("append", "overwrite", "error", "errorifexists", "ignore")
TABLE_TYPES = ("managed", "external")

# Keys that must be present and non-blank, as dotted paths.
REQUIRED_KEYS = (
    "extracts.src_table",
    "extracts.src_format",
    "extracts.src_path",
    "loads.tgt_schema",
    "loads.tgt_table",
    "loads.tgt_table_type",
    "loads.load_params.mode",
    "loads.load_params.format",
)

# Strict JSON: no single quotes, no NaN/Infinity; a malformed document lands
# in the corrupt-record column instead of half-parsing.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedControlChars": "false",
}

_DOC_SCHEMA = (
    "extracts struct<src_system:string, src_database:string, src_table:string, "
    "src_format:string, src_path:string, read_max:string, deep_clone:string, "
    "read_after_checkpoint:string, returns:string, read_options:map<string,string>, "
    "checkpoint_info:map<string,string>>, "
    "transforms map<string,string>, "
    "loads struct<tgt_system:string, tgt_catalog:string, tgt_schema:string, "
    "tgt_table:string, tgt_table_type:string, tgt_location:string, "
    "load_params:map<string,string>>, "
    "_corrupt string"
)

# A blank text stands for an absent object under these keys.
_BLANK_OBJECT = r'("(?:read_options|checkpoint_info|transforms)"\s*:\s*)"\s*"'

_TRANSFORM_SCHEMA = (
    "func_location string, Column_List array<string>, params map<string,string>"
)


def _blank(c: Column) -> Column:
    return c.isNull() | (F.trim(c) == "")


def _is_true(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)) == "true", F.lit(False))


def _is_false(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)) == "false", F.lit(False))


def read_mode_expr(src_format: Column, read_max: Column, read_after: Column) -> Column:
    """'snapshot', 'latest' or 'incremental' from the extract flags."""
    return (
        F.when(F.lower(src_format) == "delta", F.lit("snapshot"))
        .when(_is_true(read_max), F.lit("latest"))
        .when(_is_false(read_after), F.lit("snapshot"))
        .otherwise(F.lit("incremental"))
    )


def parse_config_column(configs: DataFrame, text_col: str = "config_text") -> DataFrame:
    """Parse every config document; adds ``valid`` and flattened fields.

    Output columns: all input columns, ``valid`` (strict JSON object),
    ``doc`` (the parsed struct, NULL when invalid), ``src_table``,
    ``src_format``, ``src_path``, ``read_mode``, ``transform_names`` (in
    document order) and the raw ``transforms`` map.
    """
    text = F.regexp_replace(text_col, _BLANK_OBJECT, "$1null")
    doc = F.from_json(text, _DOC_SCHEMA, JSON_OPTIONS)
    # In brackets, text after the closing brace is an error or a second element.
    alone = F.size(F.from_json(F.concat(F.lit("["), F.col(text_col), F.lit("]")), "array<string>", JSON_OPTIONS)) == 1
    parsed = configs.withColumn("_doc", doc)
    valid = (
        F.col("_doc").isNotNull()
        & F.col("_doc._corrupt").isNull()
        & F.ltrim(F.col(text_col)).startswith("{")
        & alone
    )
    ex = F.col("doc.extracts")
    lo = F.col("doc.loads")
    return (
        parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
        .withColumn("doc", F.when(F.col("valid"), F.col("_doc")))
        .drop("_doc")
        .withColumn("src_table", ex["src_table"])
        .withColumn("src_format", ex["src_format"])
        .withColumn("src_path", ex["src_path"])
        .withColumn(
            "read_mode",
            read_mode_expr(ex["src_format"], ex["read_max"], ex["read_after_checkpoint"]),
        )
        .withColumn("transforms", F.col("doc.transforms"))
        .withColumn("transform_names", F.map_keys(F.col("doc.transforms")))
        .withColumn("loads", lo)
    )


def valid_configs(configs: DataFrame) -> DataFrame:
    """Strict-JSON configs with the fields the reports join on.

    Columns: config_id, src_table, src_path, read_mode, tgt_* and transforms.
    The config table is small (one row per configured source table).
    """
    return parse_config_column(configs).where(F.col("valid"))


# --------------------------------------------------------------------------
# One config on the driver
# --------------------------------------------------------------------------


def _text(value: Any) -> str:
    if value is None:
        return ""
    return str(value).strip()


def _flag(value: Any) -> bool:
    return _text(value).lower() == "true"


def normalize_path(path: str) -> str:
    """Path without a trailing slash and with repeated slashes collapsed."""
    p = _text(path)
    while "//" in p.split("://", 1)[-1]:
        head, sep, tail = p.partition("://")
        if sep:
            p = head + sep + tail.replace("//", "/")
        else:
            p = p.replace("//", "/")
    return p.rstrip("/") if len(p) > 1 else p


def paths_overlap(a: str, b: str) -> bool:
    """True if the two paths are equal or one lies inside the other."""
    x, y = normalize_path(a), normalize_path(b)
    if not x or not y:
        return False
    return x == y or x.startswith(y + "/") or y.startswith(x + "/")


@dataclass
class TransformStep:
    name: str
    func_location: str
    columns: list[str]
    params: dict[str, Any] = field(default_factory=dict)


@dataclass
class JobConfig:
    """One table's job, parsed and normalised on the driver."""

    raw: dict
    src_table: str
    src_format: str
    src_path: str
    read_max: bool
    read_after_checkpoint: bool
    deep_clone: bool
    read_options: dict[str, str]
    log_catalog: str
    log_schema: str
    log_table: str
    log_file_field: str
    log_table_field: str
    transforms: list[TransformStep]
    tgt_catalog: str
    tgt_schema: str
    tgt_table: str
    tgt_table_type: str
    tgt_location: str
    save_mode: str
    write_format: str
    overwrite_schema: bool
    write_options: dict[str, str]

    # ---- construction -------------------------------------------------
    @classmethod
    def from_text(cls, text: str) -> "JobConfig":
        try:
            doc = json.loads(text)
        except json.JSONDecodeError as exc:
            raise ConfigInvalid(f"config is not strict JSON: {exc}") from exc
        if not isinstance(doc, dict):
            raise ConfigInvalid("config is not a JSON object")
        return cls.from_dict(doc)

    @classmethod
    def from_path(cls, path: str) -> "JobConfig":
        if not os.path.exists(path):
            raise ConfigMissing(f"config not found: {path}")
        with open(path, encoding="utf-8") as fh:
            return cls.from_text(fh.read())

    @classmethod
    def from_dict(cls, doc: dict) -> "JobConfig":
        ex = doc.get("extracts") or {}
        lo = doc.get("loads") or {}
        ck = ex.get("checkpoint_info") or {}
        params = dict(lo.get("load_params") or {})
        missing = [k for k in REQUIRED_KEYS if not _text(_dig(doc, k))]
        if missing:
            raise ConfigInvalid("missing config keys: " + ", ".join(missing))
        table_type = _text(lo.get("tgt_table_type")).lower()
        if table_type not in TABLE_TYPES:
            raise ConfigInvalid(f"bad tgt_table_type {lo.get('tgt_table_type')!r}")
        mode = _text(params.pop("mode", "")).lower()
        if mode not in SAVE_MODES:
            raise ConfigInvalid(f"bad save mode {mode!r}")
        fmt = _text(params.pop("format", "")).lower()
        overwrite_schema = _flag(params.pop("overwriteSchema", ""))
        transforms = []
        for name, spec in (doc.get("transforms") or {}).items():
            spec = spec or {}
            transforms.append(
                TransformStep(
                    name=name,
                    func_location=_text(spec.get("func_location")),
                    columns=list(spec.get("Column_List") or []),
                    params=dict(spec.get("params") or {}),
                )
            )
        cfg = cls(
            raw=doc,
            src_table=_text(ex.get("src_table")),
            src_format=_text(ex.get("src_format")).lower(),
            src_path=_text(ex.get("src_path")),
            read_max=_flag(ex.get("read_max")),
            read_after_checkpoint=_text(ex.get("read_after_checkpoint")).lower()
            != "false",
            deep_clone=_flag(ex.get("deep_clone")),
            read_options=flatten_read_options(ex.get("read_options")),
            log_catalog=_text(ck.get("catalog")),
            log_schema=_text(ck.get("schema")),
            log_table=_text(ck.get("table")) or "ingestion_log",
            log_file_field=_text(ck.get("file_field")) or "file_name",
            log_table_field=_text(ck.get("table_field")) or "table_name",
            transforms=transforms,
            tgt_catalog=_text(lo.get("tgt_catalog")),
            tgt_schema=_text(lo.get("tgt_schema")),
            tgt_table=_text(lo.get("tgt_table")),
            tgt_table_type=table_type,
            tgt_location=_text(lo.get("tgt_location")),
            save_mode=mode,
            write_format=fmt,
            overwrite_schema=overwrite_schema,
            write_options={k: str(v) for k, v in params.items()},
        )
        cfg.validate()
        return cfg

    # ---- derived ------------------------------------------------------
    def validate(self) -> None:
        if self.tgt_table_type == "external":
            if not self.tgt_location:
                raise ConfigInvalid("external target without tgt_location")
            if paths_overlap(self.src_path, self.tgt_location):
                raise SourceEqualsTarget(
                    f"external location {self.tgt_location!r} overlaps the source "
                    f"path {self.src_path!r}"
                )
        if self.overwrite_schema and self.save_mode != "overwrite":
            raise ConfigInvalid("overwriteSchema requires save mode overwrite")

    @property
    def read_mode(self) -> str:
        if self.src_format == "delta":
            return "snapshot"
        if self.read_max:
            return "latest"
        if not self.read_after_checkpoint:
            return "snapshot"
        return "incremental"

    @property
    def target_name(self) -> str:
        return qualified_name(self.tgt_catalog, self.tgt_schema, self.tgt_table)

    @property
    def log_name(self) -> str:
        return qualified_name(self.log_catalog, self.log_schema, self.log_table)

    @property
    def log_key(self) -> str:
        return self.src_table.upper()


def qualified_name(catalog: str, schema: str, table: str) -> str:
    """Backquoted ``catalog.schema.table``; a blank catalog means the current one."""
    parts = [p for p in (catalog, schema, table) if p]
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def flatten_read_options(value: Any) -> dict[str, str]:
    """Reader options given flat, nested under ``options``, or both."""
    if not isinstance(value, dict):
        return {}
    out: dict[str, str] = {}
    for k, v in value.items():
        if k == "options" and isinstance(v, dict):
            continue
        out[k] = _option_text(v)
    nested = value.get("options")
    if isinstance(nested, dict):
        for k, v in nested.items():
            out[k] = _option_text(v)
    return out


def _option_text(v: Any) -> str:
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _dig(doc: dict, dotted: str) -> Any:
    cur: Any = doc
    for part in dotted.split("."):
        if not isinstance(cur, dict):
            return None
        cur = cur.get(part)
    return cur
