"""Explicit input table schemas, so jobs never scan data to infer a schema during planning."""

OBSERVATIONS = """
    file_id bigint, obs bigint, table_name string, time_s double, deployment int,
    lat double, lon double, temperature double, pressure double, oxygen double,
    bin array<double>, beam array<double>,
    temperature_qartod_executed string, pressure_qartod_executed string,
    temperature_qc_results tinyint, frame_type string, preferred_timestamp string
"""

STORED_ROWS = """
    row_id bigint, table_name string, time_s double, deployment int,
    temperature double, pressure double, conductivity double, beam array<double>,
    temperature_qartod_executed string, pressure_qartod_executed string,
    temperature_qc_results tinyint, frame_type string
"""

LISTED_FILES = """
    file_id bigint, listing string, table_name string, name string,
    data_size double, units string, date_modified timestamp_ntz, header string
"""

STORES = "table_name string, bin array<double>, store_json string"

BUCKET_OBJECTS = """
    bucket_name string, object_key string, kind string, size_bytes bigint,
    modified_at timestamp_ntz
"""

STREAM_CONFIGS = """
    config_path string, instrument string, stream struct<method: string, name: string>,
    assignees array<string>, assigness array<string>, labels array<string>,
    harvest_options struct<
        path: string, force_harvest: boolean, refresh: boolean, test: boolean, goldcopy: boolean,
        custom_range: struct<start_dt: string, end_dt: string>
    >,
    workflow_config struct<schedule: string>
"""

STATUS_LOG = """
    write_id bigint, table_name string, last_updated timestamp_ntz, status string,
    data_ready boolean, data_check boolean, data_response string, requested_at string,
    process_status string, cloud_location string, start_date string, end_date string,
    advanced_qaqc_end_date string, processed_at string, last_refresh string
"""

REQUEST_LOG = """
    file_path string, table_name string, url string,
    params struct<begin_dt: string, end_dt: string>,
    estimated struct<request_uuid: string, size_calculation: bigint, time_calculation: bigint>,
    result struct<
        request_id: string, listing: string, download_catalog: string, status_url: string,
        request_dt: string, status_code: int, reason: string
    >
"""

INSTRUMENTS = """
    entry_id bigint, reference_designator string, platform_code string, mooring_code string,
    instrument_code string, iris_enabled boolean,
    streams array<struct<
        stream: string, method: string, begin_time: string, end_time: string, row_count: bigint
    >>
"""

STREAM_DEFINITIONS = """
    name string, stream_id bigint,
    stream_type struct<value: string>, stream_content struct<value: string>,
    parameters array<struct<
        pid: bigint, name: string, display_name: string, netcdf_name: string,
        standard_name: string, description: string, unit: struct<value: string>, data_level: int,
        data_product_type: struct<value: string>, data_product_identifier: string
    >>
"""

SHEET_ROWS = "line_id bigint, sheet string, reference_designator string, cells string"

RESPONSES = """
    response_id bigint, kind string, subject string, fetched_at timestamp_ntz,
    status_code int, body string
"""

ARRAY_FILES = "array_id bigint, table_name string, name string, content binary"

CALIBRATIONS = """
    calibration_id bigint, reference_designator string, valid_from timestamp_ntz,
    wavelengths array<double>, gains array<double>, offsets array<double>,
    limits struct<
        max_dark: double, max_negative: int, max_roughness: double, min_good_share: double
    >
"""

BY_TABLE = {
    "observations": OBSERVATIONS,
    "stored_rows": STORED_ROWS,
    "listed_files": LISTED_FILES,
    "stores": STORES,
    "bucket_objects": BUCKET_OBJECTS,
    "stream_configs": STREAM_CONFIGS,
    "status_log": STATUS_LOG,
    "request_log": REQUEST_LOG,
    "instruments": INSTRUMENTS,
    "stream_definitions": STREAM_DEFINITIONS,
    "sheet_rows": SHEET_ROWS,
    "responses": RESPONSES,
    "array_files": ARRAY_FILES,
    "calibrations": CALIBRATIONS,
}
