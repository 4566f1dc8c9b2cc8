"""Read stream configs from a directory tree with one YAML document per stream."""

import json
import re
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, pandas_udf
from pyspark.sql.types import StructType

from moorline.operators.planning import CONFIG_SUFFIX
from moorline.sources import schemas
from moorline.sources.documents import find_files, text_content

try:
    import yaml
except ImportError:
    yaml = None

_BOOLEAN_OPTIONS = ("force_harvest", "refresh", "test", "goldcopy")
_RANGE_KEYS = {"start": "start_dt", "end": "end_dt"}
_BOOLEAN_LITERALS = {
    "true": True,
    "yes": True,
    "on": True,
    "false": False,
    "no": False,
    "off": False,
}


def _yaml_to_json() -> Callable[[Column], Column]:
    """Return a UDF that converts YAML to a JSON string, or to null if the YAML is malformed.

    YAML would parse ``007``, ``no`` and ``2025-03-01`` as a number, a boolean and a date. The UDF
    keeps every scalar as its original string, except for the boolean options and null.
    """
    if yaml is None:
        raise ImportError("reading YAML configs needs the PyYAML package")

    @pandas_udf("string")
    def convert(texts: pd.Series) -> pd.Series:
        class TextLoader(getattr(yaml, "CSafeLoader", yaml.SafeLoader)):
            pass

        for tag in ("bool", "int", "float", "timestamp", "value"):
            TextLoader.add_constructor(
                f"tag:yaml.org,2002:{tag}", lambda _, node: node.value
            )

        def to_json(text: str) -> str | None:
            try:
                document = yaml.load(text, TextLoader)
                options = document.get("harvest_options") or {}
                for option in set(_BOOLEAN_OPTIONS).intersection(options):
                    options[option] = _BOOLEAN_LITERALS.get(
                        str(options[option]).lower()
                    )
                if custom_range := options.get("custom_range"):
                    options["custom_range"] = {
                        _RANGE_KEYS.get(k, k): v for k, v in custom_range.items()
                    }
                return json.dumps(document)
            except (yaml.YAMLError, AttributeError, TypeError, ValueError):
                return None

        return texts.map(to_json)

    return convert


def read_configs(
    spark: SparkSession, folder: str, streams: Sequence[str] | None = None
) -> DataFrame:
    """Read the config files under ``folder`` as rows of the ``stream_configs`` table.

    If ``streams`` is given, only files named after those streams are opened. A malformed document
    yields a row of nulls for config validation to report. A custom range accepts ``start`` and
    ``end`` as aliases for ``start_dt`` and ``end_dt``.
    """
    escaped_names = [re.sub(r"([^\w-])", r"\\\1", stream) for stream in streams or ()]
    pattern = (
        "{" + ",".join(escaped_names) + "}" if escaped_names else "*"
    ) + CONFIG_SUFFIX
    document_schema = StructType.fromDDL(schemas.STREAM_CONFIGS)[1:]
    document = from_json(_yaml_to_json()(text_content()), document_schema)
    return (
        find_files(spark, folder, pattern)
        .select(col("relative_path").alias("config_path"), document.alias("document"))
        .select("config_path", "document.*")
    )
