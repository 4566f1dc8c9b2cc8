"""Generate random fleet data with frequent key and time collisions and edge cases in every column.

All data is synthetic, including the deliberately corrupted documents.
"""

import json
import math
import random
from datetime import datetime, timedelta
from typing import Any

from tests.builders import NOW, T0, Row, at

NAN, INF, FILL = math.nan, math.inf, -9999999.0
AXIS = [0.0, 1.0, 2.0, 3.0]
INSTRUMENTS = [
    f"{site}-ND0{node}A-0{node}-{family}{node}"
    for site in ("AA00SITE", "BB00SITE")
    for node, family in enumerate(
        ("CTDXYZ00", "QADCPA00", "BOTPTA00", "CAMHDA00", "NUTNRA00")
    )
]
DEFINED_STREAM_NAMES = ("probe", "spare", "glow_2")
STREAMS = [
    f"{instrument}-streamed-{name}"
    for instrument in INSTRUMENTS
    for name in DEFINED_STREAM_NAMES
]
EDGE_CASE_STREAMS = [
    "scratch",
    "a.b+c(\\E-é-x-y-z-w",
    f"{STREAMS[0]}-copy",
    f"{STREAMS[1]} ",
]
VARIABLES = (
    "time obs lat bin beam pressure conductivity id deployment ch2b_pH_qc_results x_qc_executed "
    "frame_type t_qartod_executed été_2nd a/b"
).split()
EDGE_CASE_DATES = [
    *(
        None,
        "",
        " ",
        "yesterday",
        "2025-02-30",
        "2025-03-01T24:00:00",
        "2025-03-01T00:00",
    ),
    *(
        "2025-03-01T00:00:00\n",
        "2025-03-01",
        "2025-03-01 00:10:00",
        "2025-03-09T02:30:00",
    ),
    *(
        "2025-03-01T00:10:00.123456789Z",
        "2025-03-01T05:40:00+05:30",
        "2025-02-28T23:40:00-00:30",
    ),
]
EDGE_CASE_JSON_VALUES = [
    None,
    "",
    "TRUE",
    "true",
    "[1]",
    7,
    -2.5,
    3.0,
    True,
    [],
    ["a", 1, 2.0],
    {"k": 1},
]


class MessyFleetGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.axes = {
            s: self.pick(None, None, AXIS, AXIS, AXIS[:3])
            for s in STREAMS + EDGE_CASE_STREAMS
        }

    def pick(self, *options: Any) -> Any:
        return self.random.choice(options)

    def mostly(self, default: Any, *alternatives: Any, odds: float = 0.15) -> Any:
        return self.pick(*alternatives) if self.random.random() < odds else default

    def few(self, max_count: int) -> range:
        return range(self.random.randint(0, max_count))

    def some(self, options: list, fraction: float = 0.6) -> list:
        return [option for option in options if self.random.random() < fraction]

    def with_copies(self, rows: list[Row]) -> list[Row]:
        rows = rows + self.some(rows, 0.1)
        return self.random.sample(rows, len(rows))

    def numbered(self, id_column: str, rows: list[Row]) -> list[Row]:
        ids = self.random.sample(range(-5, 3 * len(rows)), len(rows))
        return [{**row, id_column: row_id} for row, row_id in zip(rows, ids)]

    def document(self, value: Any) -> str:
        text = json.dumps(value, ensure_ascii=self.pick(True, False))
        invalid_docs = (
            text[:-1],
            f"{text} x",
            f"{text},{text}",
            "null",
            "[]",
            "{}",
            "",
            "<html>",
        )
        return self.mostly(text, f" {text}\n", *invalid_docs, odds=0.12)

    def member(self, value: Any) -> Any:
        return self.mostly(value, *EDGE_CASE_JSON_VALUES, odds=0.08)

    def date(self, odds: float = 0.2) -> str | None:
        return self.mostly(
            at(60 * self.random.randrange(12)).isoformat(), *EDGE_CASE_DATES, odds=odds
        )

    def time(self, step: int, odds: float) -> float | None:
        edge_cases = (
            T0 + 3599.9999996,
            T0 + 0.0000014,
            T0 - 86400 * 40,
            T0 - 1e-6,
            T0 + 700200,
        )
        valid_time = self.mostly(
            T0 + 60 * step, *edge_cases, T0 + 3600 * step, odds=0.1
        )
        return self.mostly(valid_time, None, NAN, INF, -1.0, 2e10, odds=odds)

    def value(self) -> float | None:
        valid_value = round(self.random.gauss(5, 1), 1)
        return self.mostly(valid_value, None, NAN, -INF, FILL, 40.0, 0.0)

    def reading(self, stream: str, time_s: float | None) -> Row:
        return {
            "table_name": stream,
            "time_s": time_s,
            "deployment": self.mostly(1, None),
            "temperature": self.value(),
            "pressure": self.pick(1.0, 1.0, 2.0, None, NAN),
            "temperature_qartod_executed": self.mostly("11", "", " ", None, odds=0.1),
            "pressure_qartod_executed": self.mostly("11", "", None, odds=0.1),
            "frame_type": self.pick(None, "", "ok", "LIT", "DRK", "Lümen", "LIGHT"),
        }

    def stored_rows(self) -> list[Row]:
        rows = []
        for stream in [STREAMS[0]] * 20 + self.some(STREAMS + EDGE_CASE_STREAMS, 0.85):
            invalid_time_rate = (
                self.pick(0, 0, 0, 0.2, 1) if stream != STREAMS[0] else 0
            )
            for _ in self.few(25):
                row = self.reading(
                    stream, self.time(self.random.randrange(12), invalid_time_rate)
                )
                beam = self.mostly([self.value() for _ in AXIS], None, [])
                rows.append({**row, "conductivity": self.value(), "beam": beam})
        rows += [
            self.reading("from-the-year-of-nineteen-hundred", t)
            for t in (0.0, 0.5, 9e6)
        ]
        return self.numbered("row_id", rows)

    def observations(self, files: list[Row]) -> list[Row]:
        rows = []
        for file in self.some(files, 0.75):
            stream = self.mostly(file["table_name"], STREAMS[2], odds=0.03)
            edge_cases = (
                None,
                [],
                AXIS[1:],
                [2.0, 2.0],
                [0.0, None],
                [NAN],
                AXIS + [4.0],
                AXIS[::-1],
            )
            axis = self.mostly(
                self.axes[stream], *edge_cases, odds=0.2 * (stream != STREAMS[0])
            )
            first_step = self.random.randrange(8, 14)
            omit_pressure = self.mostly(False, True)
            for obs in range(self.random.randint(1, 3)):
                step = first_step + self.mostly(
                    obs, 0, odds=0.04 * (stream != STREAMS[0])
                )
                row = self.reading(stream, self.time(step, 0.03))
                coordinates = self.mostly(axis, None, AXIS[:2], odds=0.02)
                beam = self.mostly(
                    [self.value() for _ in coordinates or ()], None, [1.0], odds=0.1
                )
                row.update(
                    file_id=file["file_id"],
                    obs=2 * obs + first_step % 2,
                    bin=coordinates,
                )
                row.update(
                    beam=beam, oxygen=self.value(), lat=1.0, preferred_timestamp="clock"
                )
                rows.append({**row, "pressure": None} if omit_pressure else row)
        return self.with_copies(rows)

    def attributes(self) -> Any:
        defaults = {
            "units": self.pick("ºC", ["ºC"], "°C", "m"),
            "long_name": self.pick("A name", ""),
            "ancillary_variables": self.pick("a,b", ["a", "b,c"]),
            "data_product_identifier": self.pick(
                "T_L1", "L0", "L2 from L1", "BOTSFLU", "l1", "L10"
            ),
            "valid_range": [-5, 5.5],
        }
        return self.member(
            {name: self.member(defaults[name]) for name in self.some(list(defaults))}
        )

    def dims(self, row_dim: str) -> Any:
        return self.member(
            self.pick([row_dim], [row_dim], [row_dim, "bin"], ["bin"], ["bin", row_dim])
        )

    def header(self) -> str:
        variables = {
            name: {
                "dtype": self.member(self.pick("<f8", "|O")),
                "dims": self.dims("obs"),
                "attrs": self.attributes(),
            }
            for name in self.some(VARIABLES, 0.3)
        }
        names = self.some(
            ["title", "uuid", "UUID", "Notes", "date_downloaded", "feature_Type"]
        )
        attrs = {name: self.member('line\n"two"') for name in names}
        return self.document(
            {"attrs": self.member(attrs), "variables": self.member(variables)}
        )

    def file_name(self, stream: str) -> str | None:
        start = at(
            60 * self.random.randrange(-40, 5)
            - self.mostly(0, 86400 * 91, 86400 * 90.9)
        )
        end = start + timedelta(seconds=self.pick(0, -60, 1e-6, 60, 60, 120, 180, 600))
        time_format = self.mostly(
            "%Y%m%dT%H%M%S.%f", "%Y%m%dT%H%M%S", "%Y%m%dT%H%M%S.%f789", "%Y1340T%H%M"
        )
        name = f"deployment0002_{stream}_{start:{time_format}}-{end:{time_format}}.nc"
        provenance = f"deployment0003_{stream}_aggregate_provenance.json"
        edge_cases = (
            None,
            provenance,
            f"{provenance} {name}",
            f"x{name}ml",
            name.upper(),
            "a.txt",
        )
        return self.mostly(name, *edge_cases)

    def deliveries(self) -> tuple[list[Row], list[Row]]:
        requests, files = [], []
        suffixes = (
            "20250301T0000__daily",
            "20250303T0000__daily",
            "202503__refresh",
            "x__Daily",
        )
        for stream in STREAMS + EDGE_CASE_STREAMS:
            for day, suffix in enumerate(self.some(list(suffixes), 0.75)):
                listing = self.mostly(f"2025030{day}-{stream}", "shared", odds=0.08)
                result = {
                    "request_id": "id",
                    "listing": self.mostly(listing, None, "gone", odds=0.08),
                    "download_catalog": self.mostly(
                        f"https://source.example/{listing}", None
                    ),
                    "status_url": self.mostly(
                        "https://source.example/s", None, odds=0.05
                    ),
                    "request_dt": self.pick(
                        self.date(), "2025-03-01T00:00:00", "2025-02-20"
                    ),
                    "status_code": self.mostly(None, 400),
                }
                size = self.pick(10, 10**6, 0, None)
                seconds = self.pick(5, 500, 0)
                requests.append(
                    {
                        "file_path": f"s3://harvest-cache.example/requests/{stream}__{suffix}",
                        "table_name": stream,
                        "params": self.mostly({"begin_dt": self.date()}, None),
                        "estimated": {
                            "size_calculation": size,
                            "time_calculation": seconds,
                        },
                        "result": self.mostly(result, None, odds=0.05),
                    }
                )
                max_files = 70 if stream == STREAMS[0] else 5
                names = [self.file_name(stream) for _ in self.few(max_files)]
                for name in names + self.some(["status.txt", "old_status.txt.1"]):
                    files.append(
                        {
                            "listing": listing,
                            "table_name": stream,
                            "name": name,
                            "data_size": self.mostly(
                                self.pick(1.25, 700.0, 0.1), None, NAN, INF
                            ),
                            "units": self.pick(
                                "bytes", "Kbytes", "Mbytes", "Gbytes", "MB", None
                            ),
                            "date_modified": self.mostly(
                                at(self.random.random() * 1e4), None
                            ),
                            "header": self.pick(None, self.header()),
                        }
                    )
        return requests, self.numbered("file_id", files)

    def stores(self) -> list[Row]:
        rows = []
        required_attrs = (
            "title Owner Notes subsite node sensor collection_method stream".split()
        )
        for stream in [STREAMS[0], *self.some(STREAMS[1:] + EDGE_CASE_STREAMS, 0.85)]:
            attrs = {
                name: self.member(name[:3]) for name in self.some(required_attrs, 0.97)
            }
            metadata = {".zgroup": {}, ".zattrs": self.member(attrs)}
            for name in self.some(["time"], 0.9) + self.some(VARIABLES[1:]):
                shape = self.mostly(
                    self.pick([10], [10, 96]), [], [None], [2**40, 2**40], [0, 3]
                )
                metadata[f"{name}/.zarray"] = {
                    "dtype": self.member(self.pick("<f8", "<U3", "|i1", "|O")),
                    "shape": self.member(shape),
                    "fill_value": self.pick(None, "NaN", FILL, -1, "7"),
                }
                var_attrs = self.attributes()
                if isinstance(var_attrs, dict):
                    metadata[f"{name}/.zattrs"] = {
                        **var_attrs,
                        "_ARRAY_DIMENSIONS": self.dims("time"),
                    }
            document = self.document({"metadata": metadata})
            rows.append(
                {"table_name": stream, "bin": self.axes[stream], "store_json": document}
            )
        return rows

    def bucket_objects(self) -> list[Row]:
        folders = [
            ("live", s, "directory")
            for s in STREAMS + EDGE_CASE_STREAMS + ["index.html"]
        ]
        chunks = [
            (bucket, f"{stream}/{chunk}", "file")
            for bucket, fraction in (("live", 0.9), ("staging", 0.3))
            for stream in self.some(STREAMS, fraction)
            for chunk in self.some(["time/0", "time/1", "é x", ""])
        ]
        plots = [
            ("plots", f"{prefix}{name}", "file")
            for prefix in ("qc/", "qc/QA", "QC/", "x/qc/")
            for name in ("_month_", "a_year_.png", "xmonthx", "_Year_")
        ]
        rows = []
        for bucket, key, kind in self.with_copies(
            self.some(folders + chunks + plots, 0.95)
        ):
            kind = self.mostly(kind, "file", "directory", odds=0.1)
            size = self.pick(None, 1, 20)
            rows.append(
                dict(bucket_name=bucket, object_key=key, kind=kind, size_bytes=size)
            )
        return rows

    def stream_configs(self) -> list[Row]:
        configs = {}
        for stream in self.with_copies(STREAMS + [f"{INSTRUMENTS[0]}-streamed-gone"]):
            instrument, method, name = (
                self.mostly(part, None, "", " \t\n", odds=0.02)
                for part in stream.rsplit("-", 2)
            )
            options = {
                "path": self.mostly("s3://live.example", None, " ", odds=0.04),
                "force_harvest": self.pick(None, False, True),
                "refresh": self.pick(None, False, False, True, True),
                "goldcopy": self.mostly(False, None, True),
                "custom_range": self.mostly(
                    None, {"start_dt": self.date(), "end_dt": self.date()}
                ),
            }
            folder = self.pick(
                "", "a/", "a/b c/", "_old/", ".hidden/", "é%20:*/", "../"
            )
            labels = self.some(
                ["no", "007", "1e3", "~", "null", "a: b", " x\n", "", None, "é😀"]
            )
            configs[
                f"{folder}{stream}{self.mostly('.yaml', '.yml', '.yaml.bak', odds=0.06)}"
            ] = {
                "instrument": instrument,
                "stream": self.mostly(
                    {"method": method, "name": name}, None, odds=0.02
                ),
                "assignees": self.pick(None, [], ["crew"]),
                "assigness": self.pick(None, ["other"]),
                "labels": self.pick(None, labels),
                "harvest_options": self.mostly(options, None, odds=0.03),
                "workflow_config": self.mostly(
                    {"schedule": "0 0 * * *"}, None, {}, odds=0.04
                ),
            }
        return [{"config_path": path, **config} for path, config in configs.items()]

    def status_log(self, requests: list[Row]) -> list[Row]:
        rows = []
        for stream in [STREAMS[0]] * 20 + self.some(STREAMS + EDGE_CASE_STREAMS, 0.95):
            request_paths = [
                row["file_path"] for row in requests if row["table_name"] == stream
            ]
            for _ in range(self.random.randint(1, 5)):
                other_statuses = (
                    None,
                    "discontinued",
                    "Failed",
                    "pending",
                    "failed",
                    "failed",
                )
                rows.append(
                    {
                        "table_name": stream,
                        "last_updated": NOW
                        + timedelta(hours=self.random.randrange(-4, 2)),
                        "status": self.mostly("success", *other_statuses, odds=0.3),
                        "data_ready": self.mostly(True, False, None),
                        "data_check": self.pick(True, True, True, False, None),
                        "data_response": self.mostly(
                            self.pick(*request_paths or [None]),
                            None,
                            "x_daily",
                            "x_refresh",
                            "x",
                        ),
                        "process_status": self.mostly(
                            "success", None, "failed", "pending", odds=0.5
                        ),
                        "cloud_location": self.pick(None, "elsewhere"),
                        **{name: self.date() for name in ("start_date", "end_date")},
                        "advanced_qaqc_end_date": self.date(0.4),
                        **{
                            n: self.date(0.04) for n in ("requested_at", "processed_at")
                        },
                        "last_refresh": self.date(0.04),
                    }
                )
        return self.with_copies(self.numbered("write_id", rows))

    def instruments(self) -> list[Row]:
        rows = []
        for designator in self.with_copies(INSTRUMENTS) + [
            INSTRUMENTS[0],
            "AA00SITE-ND01A",
            "",
        ]:
            streams = [
                {
                    "stream": self.mostly(name, None, "undefined", odds=0.06),
                    "method": self.mostly("streamed", None, odds=0.03),
                    "begin_time": self.date(),
                    "end_time": self.date(),
                    "row_count": self.pick(None, 1, 2, 3),
                }
                for name in self.with_copies(list(DEFINED_STREAM_NAMES))
            ]
            parts = designator.split("-", 2)
            codes = zip(("platform_code", "mooring_code", "instrument_code"), parts)
            rows.append(
                {
                    "reference_designator": designator,
                    **{
                        name: self.mostly(code, None, "", "A.00", odds=0.1)
                        for name, code in codes
                    },
                    "iris_enabled": self.pick(True, False, None),
                    "streams": self.mostly(
                        streams, None, [], [None, *streams], odds=0.2
                    ),
                }
            )
        return self.numbered("entry_id", rows)

    def stream_definitions(self) -> list[Row]:
        def make_parameter() -> Row:
            return {
                "pid": self.mostly(self.random.randrange(14), None),
                "name": self.pick(
                    None, "time", "pressure", "pressure_depth", "beam", "salt"
                ),
                "display_name": self.pick(None, "One", "Two"),
                "unit": self.pick(None, {}, {"value": "m"}),
                "data_level": self.pick(None, 1),
                "data_product_type": self.pick(None, {"value": "Science"}),
            }

        return [
            {
                "name": name,
                "stream_id": stream_id,
                "stream_type": self.pick(None, {"value": "Science"}),
                "stream_content": self.pick({}, {"value": "Data"}),
                "parameters": self.mostly(
                    [None, *(make_parameter() for _ in self.few(14))], None, []
                ),
            }
            for stream_id, name in enumerate([*DEFINED_STREAM_NAMES, "unused"])
        ]

    def sheet_rows(self) -> list[Row]:
        def make_asset() -> Row:
            columns = ["name", "Name", "formal_name", "group_code", "wp_page"]
            columns += ["a.b `c`", "line_id"]
            cells = {
                name: self.pick("FALSE", "text", *EDGE_CASE_JSON_VALUES)
                for name in self.some(columns)
            }
            return {
                **cells,
                "instrument_url": self.pick(None, "/a", "see https://b.example", 4),
            }

        def make_thresholds() -> Row:
            defaults = {"low": 4, "high": 6.0, "spike": self.pick(0.5, 1)}
            return {name: self.member(value) for name, value in defaults.items()}

        sheet_specs = [
            ("Instruments", INSTRUMENTS * 2, make_asset),
            ("Sites", [name[:8] for name in INSTRUMENTS[::3]], make_asset),
            ("Infrastructures", [name[:14] for name in INSTRUMENTS], make_asset),
            (
                "Parameters",
                ["time", "time", "pressure", "pressure_depth", "salt"],
                make_asset,
            ),
            ("Instrument-Groups", ["x"], make_asset),
            ("sites", ["x"], make_asset),
            (
                "site_dictionary",
                INSTRUMENTS * 3,
                lambda: {"stage": self.pick(1, 2, 2.0, 3, "1")},
            ),
            (
                "calculations",
                self.with_copies(STREAMS[:20] + STREAMS[:1] * 3),
                make_thresholds,
            ),
            (
                "axis_maxima",
                ["ADCP", "QADCP", "SITE-ND04", "CTD", "probe"] * 2,
                self.axis_maximum,
            ),
        ]
        rows = [
            {
                "sheet": name,
                "reference_designator": self.mostly(
                    key, None, "", key[:10], f"{key}X", key.lower()
                ),
                "cells": self.document(make_cells()),
            }
            for name, keys, make_cells in sheet_specs
            for key in keys
        ]
        return self.numbered("line_id", rows)

    def axis_maximum(self) -> Row:
        return {"max_size": self.pick(3, 5, 6, 0, "9", None)}

    def ranges(self) -> str:
        lines = ["any,heading"]
        for instrument in INSTRUMENTS * 2:
            edge_cases = ("", "tbd", " 4", "NaN", '"5"', "5.", "1e1")
            limits = [self.mostly(limit, *edge_cases) for limit in ("4", "6.0")]
            variable = self.pick("temperature", "pressure", "conductivity")
            fields = [
                instrument,
                variable,
                '""',
                *limits,
                " L1",
                '"m, ""so"""',
                "a",
                "b",
                "c",
            ]
            lines.append(",".join(fields[: self.mostly(10, 0, 2, 5)]))
        return self.pick("\n", "\r\n").join(lines) + self.pick("", "\n")

    def annotation(self) -> Any:
        def make_epoch_millis() -> int:
            since_epoch = at(60 * self.random.randrange(-70, 130)) - datetime(
                1970, 1, 1
            )
            return int(since_epoch.total_seconds() * 1000)

        defaults = {
            "id": 1,
            "stream": self.pick(None, None, *DEFINED_STREAM_NAMES),
            "method": self.pick(None, "streamed", "other"),
            "beginDT": make_epoch_millis(),
            "endDT": self.mostly(make_epoch_millis(), None),
            "qcFlag": "fail",
            "exclusionFlag": self.pick(True, False),
            "annotation": 'Fouled.\n"See log" 潮位  ',
        }
        return self.member(
            {name: self.member(value) for name, value in defaults.items()}
        )

    def responses(self) -> list[Row]:
        def make_times_response() -> str:
            entries = [
                self.member(
                    {
                        "stream": name,
                        "method": "streamed",
                        "endTime": self.member(self.date()),
                    }
                )
                for name in self.with_copies(list(DEFINED_STREAM_NAMES))
            ]
            html_pages = (
                "<TITLE a=1>\nMainTenance</title>",
                "<title>Up</title><title>maintenance</title>",
            )
            return self.mostly(self.document(entries), *html_pages)

        def make_request_response() -> str:
            defaults = {
                "requestUUID": "uuid",
                "sizeCalculation": self.pick(0, 1500, 2**30 - 1, 2**30),
                "timeCalculation": self.pick(-1, 1, 59, 60, 119, 120, 3599, 3600, 7200),
                "allURLs": self.pick(
                    ["a"], ["a", "https://source.example/b"], ["a", 2, "c"]
                ),
            }
            fields = {name: self.member(value) for name, value in defaults.items()}
            return self.document(
                self.mostly(fields, {"message": self.member({"status": "No"})})
            )

        response_specs = [
            ("times", INSTRUMENTS, make_times_response),
            ("estimate", STREAMS, make_request_response),
            ("request", STREAMS, make_request_response),
            ("ranges", ["AA00SITE", "BB00SITE", "CC00SITE"], self.ranges),
            ("annotations", INSTRUMENTS, self.annotations),
        ]
        rows = [
            {
                "kind": kind,
                "subject": subject,
                "fetched_at": NOW,
                "status_code": self.mostly(200, 404, 500, odds=0.07),
                "body": self.mostly(make_body(), None, odds=0.02),
            }
            for kind, subjects, make_body in response_specs
            for subject in self.with_copies(self.some(subjects, 0.95))
        ]
        return self.numbered("response_id", rows)

    def annotations(self) -> str:
        return self.document([self.annotation() for _ in self.few(12)])


def generate_messy_tables(seed: int) -> dict[str, list[Row]]:
    """Generate rows for every input table, keyed by table name."""
    generator = MessyFleetGenerator(seed)
    requests, files = generator.deliveries()
    return {
        "observations": generator.observations(files),
        "stored_rows": generator.stored_rows(),
        "listed_files": generator.with_copies(files),
        "stores": generator.stores(),
        "bucket_objects": generator.bucket_objects(),
        "stream_configs": generator.stream_configs(),
        "status_log": generator.status_log(requests),
        "request_log": requests,
        "instruments": generator.instruments(),
        "stream_definitions": generator.stream_definitions(),
        "sheet_rows": generator.sheet_rows(),
        "responses": generator.responses(),
    }
